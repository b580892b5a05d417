"""Business reports over the published order, service line and part tables.

An order number can occur in several files. The basic reports join on the order number alone, so they count such an
order once per file; the others first deduplicate to one header per order with `orders.deduplicate_order_headers`.
"""
