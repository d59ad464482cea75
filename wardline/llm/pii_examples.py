"""Synthetic sentences with labeled spans, for training the PII model without annotated text.

The examples encode a labeling policy: a value in a PII format is PII unless its context indicates
otherwise, and a bare number is PII only if its context indicates that it is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.pii_candidates import luhn_remainder

# In a format, # is a digit, % a nonzero digit, ? a letter, ^ a hex digit and ! a Luhn check digit.
# In a context, {} is the placeholder for the value.
NEUTRAL_CONTEXTS = (
    "{}",
    "and then {} was seen",
    "It is {}.",
    "see {}, or ask",
    "Notes\n{}\nend",
    "({})",
    "row 17 {} done",
    "{} 310.20.455.17",
)
NON_PII_CONTEXTS = (
    "order {} has shipped",
    "Invoice no. {}",
    "tracking number: {}",
    "serial {} failed",
    "Bestellung {}",
    "ticket #{}",
    "a total of {} units",
    "it took {} ms",
    "worth ${} now",
    "file img{}.png",
    "commit a{}f done",
    "/items/{}/view",
)
PII_CONTEXTS = {
    "email": ("mail me: {}", "Contact {} today", "Kontakt: {}"),
    "ip": ("login from {}", "IP address {} blocked", "host {} is down"),
    "card": ("card number {}", "paid with Visa {}.", "Karte: {}"),
    "phone": ("call {} now", "Tel. {}", "phone: {}", "móvil {}"),
    "national_id": ("SSN {}", "social security number: {}", "taxpayer id {} on file"),
}
# Formats that are PII on their own, followed by formats that are PII only with a context keyword.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "?????@????.org",
        "???.?? [at] ???? [dot] com",
        "???? at ???? dot net",
        "???(at)???.de",
    ),
    "ip": (
        "2001:db8:^^^^:^^^::^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2^^a:^^:^^^:^:^^^^:^^:^^^:^^^^",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "37## ###### ####!",
        "################",
        "####-####-####-####",
        "#### #### #### ####",
    ),
    "phone": (
        "+1 (%##) ###-####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+%# ## #### ####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "national_id": ("%##-##-####",),
}
CONTEXT_DEPENDENT_FORMATS = {
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "national_id": ("%########", "%## ## ####"),
}
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "20##-0%-1# 1#:3#:0#",
    "0#:1#:4#",
    "19##-20##",
    "%.########",
    "%######",
    "% ### ###",
    "1############",
    "978-#-###-#####-#",
    "%# %# %# %# %# %#",
    "19## 19## 20##",
    "????@%.#.#",
)


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 16
) -> DataFrame:
    """Generate `text` and `spans` for each format and context pair, with hash-derived values."""
    kinds, formats, contexts = (
        F.lit(list(field)) for field in zip(*_build_templates())
    )
    template_idx = (F.col("id") / per_template).cast("int")
    context_parts = F.split(contexts[template_idx], r"\{}")
    examples = spark.range(len(_build_templates()) * per_template).select(
        kinds[template_idx].alias("kind"),
        context_parts[0].alias("before"),
        _fill_placeholders(formats[template_idx]).alias("value"),
        context_parts[1].alias("after"),
    )
    check_digit = (10 - luhn_remainder(F.translate("value", "!", "0"))) % 10
    value = F.replace("value", F.lit("!"), check_digit.cast("string"))
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples.select(
        F.concat("before", value, "after").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )


def _build_templates() -> list[tuple[str, str, str]]:
    """Return (kind, format, context) templates. The kind is empty for negative examples."""
    groups = [("", NON_PII_FORMATS, NEUTRAL_CONTEXTS + NON_PII_CONTEXTS[:3])]
    for kind, formats in UNAMBIGUOUS_FORMATS.items():
        groups.append((kind, formats, NEUTRAL_CONTEXTS + PII_CONTEXTS[kind]))
        groups.append(
            ("", [fmt for fmt in formats if set(fmt) <= set("%#-")], NON_PII_CONTEXTS)
        )
    for kind, formats in CONTEXT_DEPENDENT_FORMATS.items():
        groups += [
            (kind, formats, PII_CONTEXTS[kind]),
            ("", formats, NEUTRAL_CONTEXTS + NON_PII_CONTEXTS[:3]),
        ]
    return [
        (kind, fmt, context)
        for kind, formats, contexts in groups
        for fmt in formats
        for context in contexts
    ]


def _fill_placeholders(value_format: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(["#", "%", "?", "^"]),
        F.lit(
            [
                "0123456789",
                "123456789",
                "abcdefghijklmnopqrstuvwxyz",
                "0123456789abcdef",
            ]
        ),
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(alphabets[symbol], symbol)
        return F.substring(
            alphabet, F.pmod(F.hash("id", position), F.length(alphabet)) + 1, 1
        )

    return F.array_join(F.transform(F.split(value_format, ""), sample_char), "")
