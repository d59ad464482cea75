"""Candidate span generation and feature extraction for PII detection."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.expressions import find_regex_matches

# Context keywords for each PII kind in English, French, German and Spanish. The order of the kinds
# is used to break ties.
PII_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|courriel|kontakt|correo",
    "ip": r"\bip|address|host|client|server|login|adresse|dirección",
    "card": "card|visa|amex|credit|debit|paid|carte|karte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|\bcell|fax|dial|handy|móvil",
    "national_id": r"\bssn|social security|taxpayer|national id|passport",
}
PII_KINDS = tuple(PII_CONTEXT_PATTERNS)
# Keywords and symbols before or after a number that indicate it is not PII.
NON_PII_CONTEXT_PATTERN = (
    r"(\b(order|invoice|isbn|serial|tracking|ticket|part|version|build|timestamp|total|population"
    r"|reference|commande|bestellung|pedido)\b[^0-9]{0,12}|[$€£#] ?)$"
)
UNIT_PATTERN = r"^ ?([%$€£]|(usd|eur|dollars|euros|bytes|km|kg|ms|people|units)\b)"
DATE_PATTERN = r"^(19|20)\d\d[-./ ][01]?\d[-./ ][0-3]?\d\b|^[0-3]?\d[-./][0-3]?\d[-./](19|20)\d\d\b"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum of the digits in `value`, which is 0 if the check digit is valid."""

    def luhn_digit_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(position % 2 == 1, doubled).otherwise(digit)) - ord("0")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return F.aggregate(
        F.transform(reversed_digits, luhn_digit_value),
        F.lit(0),
        lambda acc, x: (acc + x) % 10,
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of `pattern`, each of which must contain a `trigger` match.

    If `is_certain` is set, matches that pass it are marked certain and the rest are dropped.
    Patterns match only at the start of a character run and avoid backtracking, so long runs take
    linear time and do not grow the stack.
    """

    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


_AT, _DIGIT = r"@|\[at]|\(at\)| dot ", "[0-9]"
_EMAIL_LOCAL_PART = r"(?<![\w.+-])[\w.+-]++"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(extract_digits(value)).between(14, 19)
        & (luhn_remainder(value) == 0),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        _AT,
        rf"{_EMAIL_LOCAL_PART}(?: ?(?:@|\[at]|\(at\)) ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?:\.| ?\[dot] ?| ?\(dot\) ?| dot )[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![\w:])(?=[A-Fa-f:]{0,39}\d)(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}++",
    ),
    CandidateGenerator(
        "card", _DIGIT, r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4,6}){2,3})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)\d{3,4}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", _DIGIT, r"\+?\(?\d(?:[ ()./-]{0,2}\d){6,}+"),
    CandidateGenerator("national_id", _DIGIT, r"(?<!\d)\d{3}([ -]?)\d\d\1\d{4}(?!\d)"),
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans may overlap.

    Each has `start`, `end`, `kind` (an index into `PII_KINDS`), `certain` and `features`.
    """

    def run_generator(generator: CandidateGenerator) -> Column:
        matches = find_regex_matches(text, generator.pattern)
        if generator.is_certain:
            matches = F.filter(
                matches, lambda match: generator.is_certain(match["value"])
            )
        kind = PII_KINDS.index(generator.kind)
        certain = generator.is_certain is not None
        metadata_fields = F.lit(kind).alias("kind"), F.lit(certain).alias("certain")
        return F.transform(
            matches, lambda match: F.struct(match.alias("match"), *metadata_fields)
        )

    def run_generators_for_trigger(trigger: str) -> Column:
        candidate_arrays = (
            run_generator(generator)
            for generator in CANDIDATE_GENERATORS
            if generator.trigger == trigger
        )
        return F.when(text.rlike(trigger), F.concat(*candidate_arrays)).otherwise(
            F.array()
        )

    def add_features(candidate: Column) -> Column:
        match = candidate["match"]
        kind = candidate["kind"]
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            kind.alias("kind"),
            candidate["certain"].alias("certain"),
            features(kind, match["value"], match["before"], match["after"]).alias(
                "features"
            ),
        )

    triggers = dict.fromkeys(generator.trigger for generator in CANDIDATE_GENERATORS)
    return F.transform(
        F.concat(*map(run_generators_for_trigger, triggers)), add_features
    )


def features(
    kind: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Build a candidate's integer feature vector: kind first, then format and context features."""
    context_pattern = F.lit(
        [f"(?iu){pattern}" for pattern in PII_CONTEXT_PATTERNS.values()]
    )[kind]
    feature_columns = (
        kind,
        F.length(value),
        F.length(extract_digits(value)),
        F.ascii(value),
        *(
            F.regexp_count(value, F.lit(separator))
            for separator in (" ", r"\.", "-", ":", "[()]")
        ),
        luhn_remainder(value) == 0,
        value.rlike(DATE_PATTERN),
        value.rlike("[A-Za-z]"),
        F.regexp_like(left_context, context_pattern),
        left_context.rlike(f"(?iu){NON_PII_CONTEXT_PATTERN}"),
        right_context.rlike(f"(?iu){UNIT_PATTERN}"),
        left_context.rlike(r"(\w|\w[-./=])$"),
        right_context.rlike(r"^(\w|[-./]\w)"),
        left_context.rlike(r"\b\d{1,6} $") | right_context.rlike(r"^ \d{1,6}(?![\d.])"),
    )
    return F.array(*(feature.cast("int") for feature in feature_columns))
