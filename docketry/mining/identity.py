"""Entity resolution for vehicles and technicians with redacted, changed or misread identifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.text import normalize_identifier
from docketry.operators.components import with_component
from docketry.operators.joins import lookup_join, top_n_per_key
from docketry.sources.scratch import checkpoint_to_parquet


def link_vehicles(orders: DataFrame, max_vins_per_plate: int = 10) -> DataFrame:
    """Group orders into connected components by shared VIN or plate, and label each with its minimum order key.

    A plate seen with more than `max_vins_per_plate` VINs is treated as a placeholder, such as TEMP, and ignored.
    Orders are not part of the graph: its nodes are VINs, with edges between those that share a plate.
    """
    order_keys = ["ro_number", "source_file"]
    vin, vins = F.col("vin"), F.col("vins")
    visits = orders.select(
        *order_keys,
        F.concat(F.lit("vin "), normalize_identifier("vin")).alias("vin"),
        F.concat(F.lit("plate "), normalize_identifier("license_plate")).alias("plate"),
    )

    # Keeping `max_vins_per_plate + 1` VINs per plate is enough to detect placeholders.
    plate_vin_pairs = visits.select("plate", "vin").dropna().distinct()
    plates = checkpoint_to_parquet(
        top_n_per_key(
            plate_vin_pairs, ["plate"], ["vin"], max_vins_per_plate + 1, "rank"
        )
        .groupBy("plate")
        .agg(
            F.sort_array(F.collect_list(vin)).alias("vins"),
            (F.count("*") <= max_vins_per_plate).alias("is_real"),
        )
    )
    edges = plates.filter("is_real").select(
        vins[0].alias("a"), F.explode(vins).alias("b")
    )

    node_from_plate = F.when(F.col("is_real"), vins[0]).when(
        vins.isNull(), F.col("plate")
    )
    without_vin = lookup_join(
        visits.filter(vin.isNull()), plates, ["plate"], "left"
    ).select(
        *order_keys,
        F.coalesce(node_from_plate, F.to_json(F.struct(*order_keys))).alias("node"),
    )
    nodes = (
        visits.filter(vin.isNotNull())
        .select(*order_keys, vin.alias("node"))
        .unionByName(without_vin)
    )

    labeled_orders = checkpoint_to_parquet(
        with_component(nodes, "node", edges).drop("node")
    )
    vehicles = labeled_orders.groupBy("component").agg(
        *(
            F.min(F.struct(*order_keys))[name].alias(f"vehicle_{name}")
            for name in order_keys
        ),
        F.count("*").alias("num_orders"),
    )
    return lookup_join(labeled_orders, vehicles, ["component"]).drop("component")


def cluster_technician_names(lines: DataFrame) -> DataFrame:
    """Cluster names transitively by single-character edits, using the most frequent spelling as the canonical name."""
    names = checkpoint_to_parquet(
        lines.select(F.lower(F.trim("technician")).alias("name"))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.count("*").alias("num_lines"))
    )
    labeled_names = checkpoint_to_parquet(
        with_component(names, "name", find_one_edit_edges(names))
    )
    clusters = labeled_names.groupBy("component").agg(
        F.min(F.struct(-F.col("num_lines"), "name"))["name"].alias("canonical_name"),
        F.sum("num_lines").alias("cluster_lines"),
    )
    return lookup_join(labeled_names, clusters, ["component"]).drop("component")


def find_one_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the edit-distance-1 graph of distinct `name` values.

    Each name is expanded into patterns with a wildcard substituted or inserted at each position. Two names are
    one edit apart if and only if they share a pattern. Linking each name to the minimum name of its pattern
    preserves connectivity with an edge count that is linear, not quadratic, in the number of names.
    """
    position = F.col("place")
    skipped_chars = F.col("skipped")
    wildcard_pattern = F.concat_ws(
        ":",
        position,
        F.concat(
            F.left("name", position), F.substr("name", position + skipped_chars + 1)
        ),
    )
    patterns = (
        names.select("name", F.explode(F.array(F.lit(0), F.lit(1))).alias("skipped"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length("name") - skipped_chars))
        )
        .select(
            F.col("name").alias("b"),
            F.unhex(F.sha2(wildcard_pattern, 256)).alias("pattern"),
        )
    )
    # Names that share a pattern differ by one character, so the alphabet size bounds each window partition.
    return patterns.select(
        F.min("b").over(Window.partitionBy("pattern")).alias("a"), "b"
    )
