"""Java regular expressions for detecting personally identifiable information (PII) in text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amanda Amy Ana Andrea Angela Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena
        Elizabeth Emily Emma Fatima Françoise Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia Karen
        Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nancy Nathalie Nicole
        Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra Sarah Sofía Sophie Susan Ursula
    """,
    ("Latin", "male"): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David
        Diego Edward François Francisco George Hans Henry Jacques James Javier Jean John José Joseph Juan Jürgen
        Kevin Klaus Louis Luis Lukas Manuel Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Peter
        Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """,
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Пётр Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
TITLE_PATTERN = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Miss|Herrn?|Frau|Monsieur|Madame|Señora?|господин|госпожа)"
PARTICLE_PATTERN = r"(?:de la|de|del|van der|van|von)"

WORD_START = r"(?<![\p{L}\p{M}\p{N}])"
WORD_END = r"(?![\p{L}\p{M}\p{N}])"
NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET_PATTERN = r"[0-9A-Fa-f]{1,4}"


@dataclass(frozen=True)
class EntityKind:
    """Patterns for one entity type: a `cue` prefix that is preserved, followed by the `value` to replace."""

    name: str
    cue: str
    value: str


# In order of precedence.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?<![._%+-])[._%+-]*+",
        r"[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    ),
    EntityKind(
        "secret",
        r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? ?(?:= ?|: ?(?=[^\s:\d]*+\d))["']?""",
        r"""[\p{L}\p{N}][^\s"',;]{5,}+""",
    ),
    EntityKind("secret", r"A[KS]IA", r"[A-Z0-9]{16}"),
    EntityKind(
        "secret",
        r"gh[opsur]_|sk-|sk_live_|xox[abp]-|Bearer ",
        r"[A-Za-z0-9][A-Za-z0-9_.-]{19,}+",
    ),
    EntityKind(
        "iban", "", r"[A-Z]{2}\d\d(?=[A-Z ]{0,6}\d)(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"
    ),
    EntityKind(
        "ipv4", r"(?<!\d\.)", rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d)"
    ),
    EntityKind(
        "hex_address",
        "",
        rf"(?:{HEXTET_PATTERN}:){{7}}{HEXTET_PATTERN}|(?:{HEXTET_PATTERN}:){{2,6}}(?::{HEXTET_PATTERN}){{1,5}}",
    ),
    EntityKind("hex_address", "", r"(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}"),
    EntityKind(
        "card", r"(?<!\d\.)", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    EntityKind("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityKind(
        "phone", r"(?:\+?1[ .-]|\+1)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    EntityKind("phone", r"\+(?:[17]|\d\d)[ .-]?", r"\(?\d(?:\)?[ .-]?\(?\d){6,11}"),
)
NAME_KIND = EntityKind("name", "", NAME_WORD_PATTERN)

_GIVEN_NAME_PATTERN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_SURNAME_PATTERN = (
    rf"(?:{PARTICLE_PATTERN} )?{NAME_WORD_PATTERN}(?:-{NAME_WORD_PATTERN})?"
)
_FULL_NAME_PATTERN = rf"{_GIVEN_NAME_PATTERN}(?:[ -]{_GIVEN_NAME_PATTERN}){{0,2}}(?: \p{{Lu}}\.)? {_SURNAME_PATTERN}"
# These two lookaheads reject most words before any alternative is tried, without losing any matches.
_NAME_START_LOOKAHEAD = r"(?=[\p{Lu}г]\p{Ll}++\.?[ -][\p{Lu}dv])"
_NOT_PLAIN_WORD_LOOKAHEAD = r"(?!\p{L}\p{Ll}*+(?<!Bearer)[,.]?\s(?![=:]))"
_PERSON_PATTERN = rf"{_NAME_START_LOOKAHEAD}(?:(?:{TITLE_PATTERN} ){{1,3}}+(?:{_FULL_NAME_PATTERN}|{_SURNAME_PATTERN})|{_FULL_NAME_PATTERN})"
_ANY_KIND_PATTERN = "|".join(f"(?:{kind.cue})(?:{kind.value})" for kind in ENTITY_KINDS)
_STRUCTURED_ENTITY_PATTERN = (
    rf"(?!\s){_NOT_PLAIN_WORD_LOOKAHEAD}(?:{_ANY_KIND_PATTERN})"
)


def contains_entities(text: Column) -> Column:
    return F.coalesce(
        text.rlike(
            f"{WORD_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_PERSON_PATTERN}){WORD_END}"
        ),
        F.lit(False),
    )


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every entity mention in `text`.

    A person is detected by a title, or by a known given name followed by a surname. Each word of a detected
    name then matches anywhere in the text, even on its own.
    """
    person_names = F.concat_ws(
        " ",
        F.regexp_extract_all(
            text, F.lit(f"{WORD_START}(?:{_PERSON_PATTERN}){WORD_END}"), 0
        ),
    )
    names_without_titles = F.regexp_replace(
        person_names, f"{WORD_START}{TITLE_PATTERN} ", ""
    )
    name_words = F.array_distinct(
        F.regexp_extract_all(names_without_titles, F.lit(NAME_WORD_PATTERN), 0)
    )
    return F.concat(
        F.lit(f"{WORD_START}(?:"),
        F.concat_ws("|", F.lit(_STRUCTURED_ENTITY_PATTERN), name_words),
        F.lit(f"){WORD_END}"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of `kind`, `cue` and `value`."""

    def parse_as_kind(kind: EntityKind) -> Column:
        anchored_pattern = rf"\A({kind.cue})({kind.value})\z"
        cue, value = (
            F.regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
        )
        parsed = F.struct(
            F.lit(kind.name).alias("kind"), cue.alias("cue"), value.alias("value")
        )
        return F.when(mention.rlike(anchored_pattern), parsed)

    # A cue's lookahead can depend on text after the mention. In that case, fall back to replacing the whole mention.
    return F.coalesce(
        *map(
            parse_as_kind,
            (*ENTITY_KINDS, NAME_KIND, EntityKind("secret", "", "(?s:.*)")),
        )
    )
