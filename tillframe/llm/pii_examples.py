"""Synthetic annotated snippets for bootstrapping a PII model when no labelled data is available.

Every value is randomly generated from a format template; no real personal data is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.pii_candidates import luhn_sql

# Each of these placeholders in a format is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "^": "12345",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
}

# (PII kind or None for a hard negative, preceding cues, value formats). "|" separates alternatives.
_TEMPLATES = (
    ("email", "|mail: |write to ", "~~~~.~~~@~~~~~.com|~~~##@~~~#.example.org"),
    ("ip", "|host |ip: ", "1##.##.1##.#|##.##.##.##|1##.1##.1##.1##|##.1##.##.1##"),
    (
        "card",
        "|card |visa: ",
        "4###############|5### #### #### ####|4###-####-####-####|3### ###### #####",
    ),
    (
        "phone",
        "|call |tel: ",
        "+1 (###) ###-####|+44 ## #### ####|+33 # ## ## ## ##|+1-###-###-####|+49##########",
    ),
    (
        "masked_email",
        "|contact ",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~(at)~~~~.org|~~~~~# at ~~~~~~~ dot net",
    ),
    (
        "ipv6",
        "|client |address: ",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%%|2001:db8::%%",
    ),
    ("local_phone", "|call |phone: ", "(###) ###-####|###-###-####|###.###.####"),
    (
        "local_phone",
        "call me on |tel. |mobile: ",
        "0## #### ####|0# ## ## ## ##|### ### ####",
    ),
    ("national_id", "|ssn: |my SSN is ", "^##-#^-###^"),
    (
        "national_id",
        "ssn |social security number: |passport no. ",
        "^########|^## ## ####",
    ),
    (
        "account",
        "|IBAN |iban: ",
        "DE####################|GB## NWBK #### #### #### ##|ES## #### #### #### #### ####",
    ),
    (
        "account",
        "account |acct no. |account number: ",
        "########|##########|############|1################",
    ),
    (
        "secret",
        'token = "|api_key=|password: |Bearer |the key is ',
        f"{'%' * 40}|{'%' * 32}|{'*' * 23}#|k_#{'*' * 40}",
    ),
    (
        None,
        "|order |invoice no. |total: |tracking ",
        "########|#########|##########|############|#### ###",
    ),
    (
        None,
        "|order |serial: |~~~ = ",
        "################|##################|#### #### #### ####",
    ),
    (None, "part |sku: |order ", "###-###-####|^##-##-####|###.###.####"),
    (
        None,
        "|date: |since ",
        "20##-0^-1#|1#.0^.19##|19## 19## 20##|## ### ###|### ### ####|## ## ## ## ##",
    ),
    (None, "|version |ISBN ", "#.##.9##.#|##.##.####|978-#-###-#####"),
    (
        None,
        "|~~~: ",
        "1#:^#:^#|#:##|face::add|~~~~ at ~~~~~.com|~~~~ at ~~~ dot ~~~~~~",
    ),
    (
        None,
        "|commit |sha1: |checksum = |~~~ = ",
        f"{'%' * 40}|{'%' * 32}|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
    (
        None,
        "#: |key # |# token |key: # ",
        f"{'~' * 22}|~~~~~~_~~~~~~~_~~~~~~~~|{'~' * 34}",
    ),
)
_PREFIXES = "|~~~~ ~~~ |~~~~~.\n|~~ ~~~~~~, |~~~ ## ~~ "
_SUFFIXES = '| ~~~ ~~~~|. ~~~~|, ~~|" ~~~|!! ~~|\n~~~'


def generate_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Deterministically generate ``count`` snippets as ``text``, with their ground-truth ``spans``."""

    def random_choice(salt: str, choices: Column, *keys: Column) -> Column:
        return F.element_at(
            choices, F.pmod(F.hash("id", F.lit(salt), *keys), F.size(choices)) + 1
        )

    def render_format(name: str, formats: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for pair in _ALPHABETS.items() for part in pair)
        )
        format_chars = F.split(random_choice(name, F.split(formats, r"\|")), "")
        chars = F.transform(
            format_chars,
            lambda char, i: random_choice(
                name, F.split(F.coalesce(alphabets[char], char), ""), i
            ),
        )
        return F.array_join(chars, "").alias(name)

    templates = F.array(
        *(
            F.array(*(F.lit(part).cast("string") for part in template))
            for template in _TEMPLATES
        )
    )
    templates_df = spark.range(count, numPartitions=4).withColumn(
        "template", random_choice("template", templates)
    )
    kind, cues, formats = (F.col("template")[i] for i in range(3))
    prefix = F.concat(
        render_format("opening", F.lit(_PREFIXES)), render_format("cue", cues)
    ).alias("lead")
    parts = templates_df.select(
        kind.alias("kind"),
        prefix,
        render_format("value", formats),
        render_format("tail", F.lit(_SUFFIXES)),
    )
    variants_sql = (
        "transform(sequence(0, 9), d -> regexp_replace(value, '.$', string(d)))"
    )
    luhn_check_sql = luhn_sql("regexp_replace(number, '[^0-9]', '')")
    parts = parts.withColumn(
        "value",
        F.expr(
            f"if(kind = 'card', filter({variants_sql}, number -> {luhn_check_sql})[0], value)"
        ),
    )
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        F.length(F.concat("lead", "value")).alias("end"),
    )
    spans = F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span)))
    return parts.select(
        F.concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )
