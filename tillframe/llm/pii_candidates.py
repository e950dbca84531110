"""Proposing spans that might be personal data, and describing their format and context. Built-in functions only.

The patterns are possessive and start only where a run of their characters does. That finds the same matches
as their plain forms, but in linear time and without recursion, even in a text that is one endless number.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillframe.llm.columns import let, exclusive_scan

_CONTEXT_CHARS = 32
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS_SQL = "regexp_replace(c.value, '[^0-9]', '')"


def luhn_sql(digits: str) -> str:
    """SQL for whether a string of digits passes the Luhn check."""
    terms = f"transform(split(reverse({digits}), ''), (d, i) -> int(d) * (1 + i % 2))"
    return f"aggregate({terms}, 0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"


@dataclass(frozen=True)
class CandidateGenerator:
    """One way of proposing spans.

    ``pattern`` is tried on texts that contain ``hint``. ``well_formed`` is a SQL test of the match ``c.value``,
    and ``cues`` are words that announce this kind. A well-formed match of a ``certain`` kind needs no model.
    """

    kind: str
    pattern: str
    hint: str
    well_formed: str
    cues: str
    certain: bool = False


_MAIL_CUES = "e-?mail|contact|write|correo|courriel"
_ADDRESS_CUES = "ip|address|host|server|client"
_PHONE_CUES = "(tele)?phone|tel|call|mobile|fax|telefon|teléfono|téléphone"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        well_formed="true",
        cues=_MAIL_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        well_formed=f"c.value RLIKE '^{_OCTET_PATTERN}([.]{_OCTET_PATTERN}){{3}}$'",
        cues=_ADDRESS_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        well_formed=f"if(length({_DIGITS_SQL}) BETWEEN 13 AND 19, {luhn_sql(_DIGITS_SQL)}, false)",
        cues="card|visa|karte|carte|tarjeta",
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        well_formed=f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
        cues=_PHONE_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        hint=r"dot|at[\])]",
        well_formed=r"c.value RLIKE r'[\[(]at|dot[\])]| dot (com|org|net|edu)$'",
        cues=_MAIL_CUES,
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}+",
        hint=":",
        well_formed="c.value RLIKE '^[0-9A-Fa-f]{4}.*::|(:.+){7}' AND c.value RLIKE '[0-9]'",
        cues=_ADDRESS_CUES,
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![0-9])\(?[0-9]{2,4}+\)?(?:[ .-][0-9]{2,4}+){2,4}+",
        hint="[0-9]",
        well_formed="c.value RLIKE '^([(][0-9]{3}[)] |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$'",
        cues=_PHONE_CUES,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        hint="[0-9]",
        well_formed="c.value RLIKE '^(?!000|666|9)...-(?!00)..-(?!0000)'",
        cues="ssn|social security|taxpayer|passport",
    ),
    CandidateGenerator(
        "account",
        r"(?<![0-9A-Z])(?:[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}+(?: ?[0-9]{1,3})?|[0-9]{8,19}+)(?![0-9])",
        hint="[0-9]",
        well_formed="c.value RLIKE '^[A-Z]{2}[0-9]{2} ?([A-Z]{4})?[0-9 ]+$'",
        cues="account|acct|iban|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        hint="[0-9]",
        well_formed="c.value RLIKE '[0-9]' AND c.value RLIKE '[A-Za-z]'",
        cues="token|key|secret|password|bearer",
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)

# Words that announce a number or code which belongs to a thing rather than a person.
_NON_PII_CUES = "order|invoice|isbn|sku|part|serial|version|build|commit|sha1?|checksum|total|date|tracking"


def _preceded_by_cue_sql(cues: str) -> str:
    return rf"c.before RLIKE r'(?iu)(?<!\p{{L}})({cues})(?!\p{{L}})'"


def _case_by_kind_sql(cases: dict[int, str]) -> str:
    return f"CASE c.kind {' '.join(f'WHEN {kind} THEN {sql}' for kind, sql in cases.items())} END"


# SQL for the features of a candidate ``c``. Each is a small whole number.
FEATURES = {
    **{kind: f"c.kind = {at}" for at, kind in enumerate(KINDS)},
    "well_formed": _case_by_kind_sql(
        {at: generator.well_formed for at, generator in enumerate(GENERATORS)}
    ),
    "length": "least(length(c.value), 48) div 4",
    "digits": f"least(length({_DIGITS_SQL}), 20)",
    "separators": "least(regexp_count(c.value, '[^0-9A-Za-z]'), 8)",
    "cued": _case_by_kind_sql(
        {
            at: _preceded_by_cue_sql(generator.cues)
            for at, generator in enumerate(GENERATORS)
        }
    ),
    "cued_harmless": _preceded_by_cue_sql(_NON_PII_CUES),
    "assigned": r"c.before RLIKE r'[=:] ?\p{Punct}?\z'",
    "continues_left": r"c.before RLIKE r'([\p{L}+]|[0-9][ ().-]{0,2})\z'",
    "continues_right": r"c.after RLIKE r'^(\p{L}|[ .-]?[0-9])'",
}
FEATURES_SQL = f"array({', '.join(f'int({sql})' for sql in FEATURES.values())})"


def find_candidate_spans(text: Column) -> Column:
    """What the generators propose, by generator and then position. Spans of different generators may overlap.

    Each has the generator's number as ``kind``, its ``start`` and exclusive ``end`` in code points, its
    ``value``, and a little of the text ``before`` and ``after`` it, up to the generator's next match.
    """
    hints = sorted({generator.hint for generator in GENERATORS})

    def search(hinted: Column) -> Column:
        searches = []
        for kind, generator in enumerate(GENERATORS):
            matches = F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
                F.split(text, generator.pattern).alias("gaps"),
            )
            searches.append(
                F.when(
                    hinted[hints.index(generator.hint)] & text.rlike(generator.pattern),
                    matches,
                )
            )
        return F.array_compact(F.array(*searches))

    return F.flatten(
        F.transform(
            let(F.array(*(text.rlike(hint) for hint in hints)), search),
            _add_match_offsets,
        )
    )


def _add_match_offsets(matches: Column) -> Column:
    """A match starts where the gaps and matches before it end."""
    values, gaps = matches["values"], matches["gaps"]

    def candidate(offset: Column, at: Column) -> Column:
        start = offset + F.length(gaps[at])
        return F.struct(
            matches["kind"].alias("kind"),
            start.alias("start"),
            (start + F.length(values[at])).alias("end"),
            values[at].alias("value"),
            F.substring(gaps[at], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            F.substring(gaps[at + 1], 1, _CONTEXT_CHARS).alias("after"),
        )

    strides = F.transform(
        values, lambda value, at: F.length(gaps[at]) + F.length(value)
    )
    return F.transform(
        exclusive_scan(strides, lambda total, stride: total + stride), candidate
    )
