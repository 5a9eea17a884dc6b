"""Synthetic examples for training a detector without hand-labelled data. All values are randomly generated."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.llm.pii import checks

# Each of these template placeholders is replaced with a random character from its alphabet.
# "?" is replaced with a valid check digit and "!" with an invalid one.
_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_lowercase,
}

# Value templates and context prefixes for each kind. "other" holds hard negatives that only resemble PII.
_PII_TEMPLATES = {
    "email": (
        "&&&&&.&&&@&&&&&.com|&&&& [at] &&&&& [dot] org|&&&&##(at)&&&&&&.de|&&&&&& at &&&& dot com",
        "e-mail: |write to |Kontakt: |correo ",
    ),
    "ip": (
        "%#.1##.##.1##|2001:db8:~~~~::~~~|2a0~:~~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~|fe80::~~~~:~~~~:~~~~:~~~~",
        "client |IP address: |host=|Server ",
    ),
    "card": (
        "4##############?|5### #### #### ###?|4###-####-####-###?|4###.####.####.###?|37## ###### ####?",
        "card number |Visa: |Kreditkarte |tarjeta ",
    ),
    "phone": (
        "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|0%# #### ####|0% ## ## ## ##|0%##/#######",
        "call |phone: |Tel. |mobile |appelez le |fax ",
    ),
    "ssn": ("%1#-%#-%###|1## %# %###", "SSN: |social security number "),
    "iban": (
        "DE?? #### #### #### #### ##|FR??#######################|GB??BANK##############|ES?? #### #### #### #### ####",
        "IBAN |account: |Konto |cuenta ",
    ),
    "secret": (
        "AKIA^^^^^^^%^^^^^^^^|ghp_#***********************************|sk-**********#*********",
        "key |token: ",
    ),
    "other": (
        "20##-0%-1#|20##-0%-1# 1#:%#:%#|1#.0%.19##|19##-20##|% ### ### ###|%#.###.###|%## ### ###|#.##.###.%###"
        "|978-#-###-#####-#|%#########|%############|%##############!|%###-####-####|## ## ##|%#.######|1#:%#:%#"
        "|~~:~~:~~:~~:~#:~~|~~~~~~~#-~~~~-4~~~-~~~~-~~~~~~~~~~~~|~~~~~~~#~~~~~~~~~~~~~~~~~~~~~~~~|AB##############"
        "|~~~~~~~~~~~~#~~~~~~~~~~~~~~~~~~~~~~~~~~~|&&&&&&_&&&&&&_20##|&&&&&-&&&&-##-&&&&&&|&&&& at &&& dot &&&&&&",
        "order |invoice no. |serial: |version |commit |sha256=|total $|tracking #|date: |file ",
    ),
}
# Ambiguous values that count as PII only after one of their context prefixes.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ("%#########|%## ### ###", "call |phone: |Tel. |llame al "),
    "secret": (
        "~~~~#~~~~~~~~~~~~~|~~~~~~~~~~~~#~~~~~~~~~~~~~~~~~~~~~~~~~~~|********#***************",
        'password=|token = "|api_key: |Bearer |Passwort: |client_secret=',
    ),
}
_NEUTRAL_PREFIXES = "|and |und die |sur le |de la |it was |see (|Done. |as follows: "
_SUFFIXES = "| and so on|. Then|, but| und| et la|)|\n"


def invented_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` synthetic ``text`` snippets labelled with PII ``spans``. The output is deterministic."""
    template_groups = [(kind, *group, False) for kind, group in _PII_TEMPLATES.items()]
    template_groups += [
        (kind, *group, True) for kind, group in _CONTEXT_DEPENDENT_TEMPLATES.items()
    ]
    template_groups += [("other", *_PII_TEMPLATES["other"], False)] * len(
        template_groups
    )

    def choose(options: Column, *salt: Column | str) -> Column:
        return options[F.pmod(F.xxhash64("id", *map(F.lit, salt)), F.size(options))]

    def choose_delimited(options: Column | str, salt: str) -> Column:
        return choose(F.split(F.lit(options), r"\|"), salt)

    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )
    group = choose(
        F.array(*(F.struct(*map(F.lit, group)) for group in template_groups)), "family"
    )
    df = spark.range(count).select(
        "id", F.inline(F.array(group)).alias("kind", "shapes", "phrases", "announced")
    )
    template = F.split(choose_delimited(F.col("shapes"), "shape"), "")
    value_chars = F.transform(
        template,
        lambda char, i: F.coalesce(choose(F.split(alphabets[char], ""), i), char),
    )
    use_context = F.col("announced") | choose(F.lit([True, False]), "announced")
    prefix = choose_delimited(
        F.when(use_context, F.col("phrases")).otherwise(_NEUTRAL_PREFIXES), "lead"
    )
    df = df.select(
        "id",
        "kind",
        prefix.alias("lead"),
        F.explode(F.array(F.array_join(value_chars, ""))).alias("value"),
    )
    df = df.withColumn("value", _with_check_digits(F.col("value")))

    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.when(F.col("kind") != "other", F.array(span)).otherwise(F.array())
    return df.select(
        F.concat("lead", "value", choose_delimited(_SUFFIXES, "ending")).alias("text"),
        spans.alias("spans"),
    )


def _with_check_digits(value: Column) -> Column:
    def generate_variants(placeholder: str) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(10 ** len(placeholder) - 1)).cast(
            "array<string>"
        )
        return F.transform(
            numbers,
            lambda n: F.replace(
                value, F.lit(placeholder), F.lpad(n, len(placeholder), "0")
            ),
        )

    return (
        F.when(
            value.contains("??"), F.filter(generate_variants("??"), checks.is_iban)[0]
        )
        .when(value.contains("?"), F.filter(generate_variants("?"), checks.is_card)[0])
        .when(
            value.contains("!"),
            F.filter(generate_variants("!"), lambda variant: ~checks.is_card(variant))[
                0
            ],
        )
        .otherwise(value)
    )
