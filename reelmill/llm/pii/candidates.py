r"""SQL expressions that extract arrays of definite and candidate PII spans from text.

Every pattern runs in linear time and constant stack space on any input: quantifiers are possessive or bounded, and a
lookbehind prevents a failed match from being retried at each character of a run.
"""

from typing import NamedTuple

from reelmill.llm.pii.sqltext import (
    bind_variable,
    raw_string_literal,
    cumulative_aggregate,
)

# Maximum number of context characters captured before and after a match.
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# Context is read from chunks of this length, since indexing into the full text requires a scan from the start.
_CHUNK_CHARS = 256


class Pattern(NamedTuple):
    """A regular expression and a SQL predicate on the matched ``value``. Matches that fail it are dropped."""

    regex: str
    condition: str = "true"


def digits(value: str) -> str:
    """Build SQL that strips non-digit characters from ``value``."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _passes_luhn(number: str) -> str:
    weighted_digit = f"int(digit) * (2 - (length({number}) - place) % 2)"
    terms = f"transform(split({number}, ''), (digit, place) -> {weighted_digit})"
    return f"aggregate({terms}, 0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Each kind yields its leftmost, non-overlapping matches. Ties between spans are broken in this order.
STRICT_PATTERNS = {
    "email": Pattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": Pattern(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "value RLIKE " + raw_string_literal(rf"^(?:(?>{_OCTET}\.)){{3}}{_OCTET}$"),
    ),
    "card": Pattern(
        r"[0-9](?:[ -]?[0-9]){13,}+",
        bind_variable(
            "number",
            digits("value"),
            f"length(number) <= 19 AND {_passes_luhn('number')}",
        ),
    ),
    "phone": Pattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({digits('value')}) IN (10, 11, 12, 13, 14, 15)",
    ),
}

# High-recall patterns. Matches can overlap across kinds, and most are false positives.
LOOSE_PATTERNS = {
    "local_phone": Pattern(
        r"[(0-9](?<![\w+].)[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+",
        f"length({digits('value')}) >= 7",
    ),
    "national_id": Pattern(r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)"),
    "iban": Pattern(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)"
    ),
    "hardware_address": Pattern(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)"
    ),
    "spelled_email": Pattern(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,4}+"
    ),
    "secret": Pattern(
        r"(?<![\w/+-])(?=[A-Za-z_/+-]{0,64}+[0-9]|[A-Z]{16})[\w/+-]{8,}+"
    ),
}

# Necessary conditions for each kind to match. These are much cheaper to evaluate than the full patterns.
_PREFILTERS = {
    "email": "contains(text, '@')",
    "hardware_address": "contains(text, ':')",
    "secret": "has_digit OR text RLIKE '[A-Z]{16}'",
    "spelled_email": "text RLIKE "
    + raw_string_literal(r"[ \[(](?:at[\])]|@ |at [\w-]{1,63}+(?:\.\w| ?[ \[(]dot))"),
}


def build_matches_sql(patterns: dict[str, Pattern]) -> str:
    """Build SQL for the matches in ``text`` as ``(start, end, kind, value, before, after)`` structs, grouped by kind.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Requires a ``has_digit`` column.
    """
    matches_by_kind = (
        f"if({_PREFILTERS.get(kind, 'has_digit')}, {_locate_matches_sql(kind, *pattern)}, array())"
        for kind, pattern in patterns.items()
    )
    context_before = _substring_sql(
        f"greatest(hit.start - {CONTEXT_BEFORE}, 0)",
        f"least(hit.start, {CONTEXT_BEFORE})",
    )
    fields = ", ".join(
        f"hit.{field} AS {field}" for field in ("start", "end", "kind", "value")
    )
    match_struct = f"struct({fields}, {context_before} AS before, {_substring_sql('hit.end', str(CONTEXT_AFTER))} AS after)"
    matches_with_context = bind_variable(
        "pieces",
        f"regexp_extract_all(text, '(?s).{{1,{_CHUNK_CHARS}}}+', 0)",
        f"transform(hits, hit -> {match_struct})",
    )
    return bind_variable(
        "hits",
        f"concat({', '.join(matches_by_kind)})",
        f"if(size(hits) > 0, {matches_with_context}, array())",
    )


def _substring_sql(start: str, length: str) -> str:
    """Build SQL that reads ``length`` characters at offset ``start`` from the chunked text in ``pieces``."""
    current_chunk, next_chunk = (
        f"get(pieces, int({start} DIV {_CHUNK_CHARS}) + {step})" for step in (0, 1)
    )
    return f"substr(concat_ws('', {current_chunk}, {next_chunk}), {start} % {_CHUNK_CHARS} + 1, {length})"


def _locate_matches_sql(kind: str, regex: str, condition: str) -> str:
    """Build SQL for the matches of ``regex`` that satisfy ``condition``, with their offsets.

    Spark does not return match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """
    end_offsets = cumulative_aggregate(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))",
        "{} + {}".format,
    )
    match_struct = f"struct(ends[i] - length(value) AS start, ends[i] AS end, '{kind}' AS kind, value AS value)"
    valid_matches = f"filter(transform(found, (value, i) -> if({condition}, {match_struct}, NULL)), match -> match IS NOT NULL)"
    matches_with_offsets = bind_variable(
        "gaps",
        f"split(text, {raw_string_literal(regex)})",
        bind_variable("ends", end_offsets, valid_matches),
    )
    return bind_variable(
        "found",
        f"regexp_extract_all(text, {raw_string_literal(regex)}, 0)",
        f"if(size(found) > 0, {matches_with_offsets}, array())",
    )
