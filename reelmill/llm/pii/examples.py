"""Synthetic sentences containing PII or hard negatives, for training when no labelled text is available.

All values are random. In a template, ``#`` is a digit, ``!`` a digit from 2 to 9, ``%`` a hexadecimal digit, ``^`` an
uppercase letter, ``~`` a lowercase letter, ``&`` an uppercase letter or digit, and ``*`` any letter or digit.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.pii.features import CONTEXT_KEYWORDS
from reelmill.llm.pii.sqltext import bind_variable, raw_string_literal

_ALPHABETS = {
    "#": string.digits,
    "!": string.digits[2:],
    "%": string.hexdigits[:16],
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Formats recognizable as PII without context. The ``??`` in an IBAN is replaced with its check digits.
_DISTINCTIVE_TEMPLATES = {
    "local_phone": [
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "0# ## ## ## ##",
        "0!## #######",
        "0!#/########",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "GB??^^^^##############",
        "ES??" + "#" * 20,
        "FR??" + " ####" * 5 + " ###",
    ],
    "hardware_address": [
        "2%%%" + ":%%%%" * 7,
        "2###:%%%:%%::%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "%%:%%:%%:%%:%%:%%",
    ],
    "spelled_email": [
        "~~~~ at ~~~~~~ dot com",
        "~~~.~~~~~ [at] ~~~~ [dot] org",
        "~~~~~##(at)~~~~~.net",
        "~~~~~~ @ ~~~~~~~.com",
    ],
    "secret": [
        "AKIA" + "&" * 16,
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
        "AIza" + "*" * 35,
    ],
}

# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "local_phone": ["##########", "!## ####", "### ### ###", "!##-####"],
    "national_id": ["#########", "### ## ####"],
    "secret": [
        "%" * 12,
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 11 + "#",
        "*" * 24,
        "^~~~~~~####",
        "~~~~~~~#",
    ],
}

_NON_PII_TEMPLATES = {
    "times": [
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##0#1#",
        "1#:3#:4#",
        "0#:1#:2#:3#",
    ],
    "numbers": [
        "!.###.###",
        "!# ### ###",
        "#####.##",
        "#.########",
        "## ## ## ## ## ## ##",
        "#.#.####.###",
    ],
    "names": [
        "~~~~~~~-##",
        "~~~~_~~~~~_v#",
        "^~~~~~###",
        "~~~/~~~~#/~~~~~",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    ],
    "articles": [
        "978-#-###-#####-#",
        "^^-#####-^",
        "^^## #### #### ####",
        "^^##^^^^########",
        "^" * 17,
        "^" * 20,
    ],
    "places": ["~~~~~~~ at ~~~~~~.com", "~~~~ at www.~~~~~.org", "~~~~ at #.##"],
}

_SEPARATORS = [" ", ": ", "=", ' = "', " is ", ': "', " number ", ". "]
_FILLERS = [
    "",
    "~~~ ~~~~~~ ",
    "^~~~~ ~~ ~~~~, ",
    "~~~~~~~ ~~ ~~~~~ ~~~ ~~~~~~~~ ~~~~ ",
    "~~~~~.\n",
]
_ENDINGS = ["", ".", " ~~~ ~~~~~~", ", ~~~~ ~~", '" ~~~~~', "\n^~~~"]
_UNITS = [" USD", " km", " people", "/~~~~", ".~~~"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(text, spans)``, each containing one random value.

    ``spans`` holds the value's ``(start, end, kind)`` if it is PII, and is empty otherwise.
    """

    def hash_sql(*salt: object) -> str:
        return f"xxhash64({seed}, id, {', '.join(map(str, salt))})"

    def choice_sql(options: str, salt: int) -> str:
        return bind_variable(
            "options", options, f"options[int(pmod({hash_sql(salt)}, size(options)))]"
        )

    def fill_template_sql(template: str, salt: int) -> str:
        alphabets = ", ".join(
            raw_string_literal(part) for pair in _ALPHABETS.items() for part in pair
        )
        random_char = f"substr(alphabet, 1 + int(pmod({hash_sql(salt, 'place')}, length(alphabet))), 1)"
        character = bind_variable(
            "alphabet", f"coalesce(try_element_at(map({alphabets}), c), c)", random_char
        )
        return f"array_join(transform(filter(split({template}, ''), c -> c != ''), (c, place) -> {character}), '')"

    def array_sql(options: list[str]) -> str:
        return f"split({raw_string_literal('|'.join(options))}, '[|]')"

    def scenario_sql(
        kind: str, templates: list[str], keywords: list[str], endings: list[str]
    ) -> str:
        fields = f"{array_sql(templates)} AS shapes, {array_sql(keywords)} AS cues, {array_sql(endings)} AS ends"
        return f"struct('{kind}' AS kind, {fields})"

    def interleave_blanks(keywords: str) -> list[str]:
        return [option for keyword in keywords.split() for option in (keyword, "")]

    scenarios = [
        scenario_sql(
            kind, templates, interleave_blanks(CONTEXT_KEYWORDS[kind]), _ENDINGS
        )
        for kind, templates in _DISTINCTIVE_TEMPLATES.items()
    ]
    scenarios += [
        scenario_sql(kind, templates, CONTEXT_KEYWORDS[kind].split(), _ENDINGS)
        for kind, templates in _AMBIGUOUS_TEMPLATES.items()
    ]
    hard_negatives = [*_AMBIGUOUS_TEMPLATES.values(), *_NON_PII_TEMPLATES.values()]
    scenarios += [
        scenario_sql(
            "",
            templates,
            interleave_blanks(CONTEXT_KEYWORDS["harmless"]),
            _ENDINGS * 3 + _UNITS,
        )
        for templates in hard_negatives
    ]

    rotated_chars = (
        "split(replace(substr(value, 5), ' ') || substr(value, 1, 2) || '00', '')"
    )
    remainder = f"aggregate({rotated_chars}, 0, (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"
    span = "struct(length(before) AS start, length(before || value) AS end, kind)"
    scenario = choice_sql(f"array({', '.join(scenarios)})", 1)
    return (
        spark.range(count)
        .selectExpr("id", f"inline(array({scenario}))")
        .selectExpr(
            "*",
            f"{fill_template_sql(choice_sql('shapes', 2), 3)} AS value",
            f"{choice_sql('cues', 4)} AS cue",
        )
        .selectExpr(
            "kind",
            f"{fill_template_sql(choice_sql(array_sql(_FILLERS), 5), 6)} || if(cue = '', '', cue || {choice_sql(array_sql(_SEPARATORS), 7)}) AS before",
            f"if(kind = 'iban', replace(value, '??', lpad(string(98 - {remainder}), 2, '0')), value) AS value",
            f"{fill_template_sql(choice_sql('ends', 8), 9)} AS after",
        )
        .selectExpr(
            "before || value || after AS text",
            f"if(kind = '', array(), array({span})) AS spans",
        )
    )
