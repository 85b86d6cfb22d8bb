"""Features for the PII classifier: small integers that describe a candidate's format and surrounding text."""

from reelmill.llm.pii.candidates import LOOSE_PATTERNS, digits
from reelmill.llm.pii.sqltext import raw_string_literal

# Keywords that precede each kind of value, in English, German, French and Spanish. The last group indicates non-PII.
CONTEXT_KEYWORDS = {
    "local_phone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "national_id": "ssn security taxpayer tin versicherungsnummer sécurité seguro",
    "iban": "iban account bank transfer konto compte cuenta",
    "hardware_address": "ip ipv6 mac address host client device adresse dirección",
    "spelled_email": "mail email contact write reach kontakt courriel correo",
    "secret": "password passwd pwd secret token key apikey bearer credential passwort passe contraseña clave",
    "harmless": "order invoice isbn sku part serial version build commit checksum sha1 md5 ticket page total "
    "model date visit see bestellung facture pedido",
}


def _char_count_sql(char_class: str) -> str:
    return f"length(regexp_replace(match.value, {raw_string_literal(f'[^{char_class}]+')}, ''))"


def _regex_flag_sql(field: str, regex: str) -> str:
    return f"int({field} RLIKE {raw_string_literal(regex)})"


def _passes_mod_97() -> str:
    """Build SQL for the IBAN checksum (ISO 13616): with the first four characters moved to the end, mod 97 must be 1."""
    rotated_chars = (
        "split(replace(substr(match.value, 5), ' ') || substr(match.value, 1, 4), '')"
    )
    step = "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    return f"int(match.kind = 'iban' AND aggregate({rotated_chars}, 0, {step}) = 1)"


FEATURES = {
    **{f"is_{kind}": f"int(match.kind = '{kind}')" for kind in LOOSE_PATTERNS},
    "length": "length(match.value)",
    "digits": f"length({digits('match.value')})",
    "capitals": _char_count_sql("A-Z"),
    "small_letters": _char_count_sql("a-z"),
    "letters_past_f": _char_count_sql("g-zG-Z"),
    "spaces": _char_count_sql(" "),
    "hyphens": _char_count_sql("-"),
    "dots": _char_count_sql("."),
    "colons": _char_count_sql(":"),
    "slashes": _char_count_sql("/"),
    "underscores": _char_count_sql("_"),
    "brackets": _char_count_sql(r"(\["),
    "first_group": "length(regexp_extract(match.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(match.value), '[0-9A-Za-z]+', 0))",
    "class_changes": "size(split(match.value, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])'))",
    "leading_zero": _regex_flag_sql("match.value", r"^\(?0"),
    "holds_year": _regex_flag_sql(
        "match.value", r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"
    ),
    "spelled_dot": _regex_flag_sql("match.value", r"\Wdot\W| @ "),
    "key_prefix": _regex_flag_sql(
        "match.value", "^(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-)"
    ),
    "checksum": _passes_mod_97(),
    "assigned": _regex_flag_sql("match.before", r"""[=:] ?["']?$"""),
    "in_link": _regex_flag_sql("match.before", r"(?:www\.|//)\S*$"),
    "continues_number": _regex_flag_sql("match.before", r"[0-9+][ .,:-]?$|[$€£] ?$"),
    "unit_after": _regex_flag_sql(
        "match.after", r"^(?:[.,:/]\w| ?(?:%|€|(?:USD|EUR|km|kg|bytes|people|units)\b))"
    ),
    **{
        f"{kind}_cue": _regex_flag_sql(
            "match.before",
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})",
        )
        for kind, keywords in CONTEXT_KEYWORDS.items()
    },
}

# SQL array of all features, computed from the ``match`` struct.
FEATURE_VECTOR_SQL = f"array({', '.join(FEATURES.values())})"
