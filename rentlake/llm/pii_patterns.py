"""PII detection patterns (Java regular expressions) and the given-name lists used to recognise person names."""

from typing import NamedTuple

# Common given names, by script and gender. A surrogate is drawn from the same list as the name it replaces.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "alice amelia anna barbara camille carmen charlotte claire elena elizabeth emily emma giulia "
    "greta hannah helen isabel jane jennifer jessica julia laura linda lucia margaret maria marie mary olivia patricia "
    "sarah sofia sophie susan ursula",
    (
        "Latin",
        "male",
    ): "andrew antonio carlos charles daniel david diego edward george giovanni hans henry jacques "
    "james javier john joseph juan klaus louis lukas marco matthew michael miguel oliver pablo paul peter pierre "
    "richard robert stefan thomas william",
    (
        "Cyrillic",
        "female",
    ): "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("Greek", "female"): "αγγελική άννα βασιλική ελένη κατερίνα μαρία σοφία",
    ("Greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος παύλος χρήστος",
}
# Honorifics that indicate a name follows. They are preserved.
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra г-жа г-н".split()
# Surname particles. Like initials, they are preserved.
PARTICLES = "al bin da de del della den der di dos du la le van von".split()
# Gendered surname suffixes. The suffix is preserved and only the stem is replaced.
SURNAME_ENDINGS = (
    "ova eva ov ev ska ski ова ева ина ов ев ин ская ский ου ος ης".split()
)

# Replacement characters for each lower-case character class. The first matching class is used.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    "[աեէըիոօ]": "աեիո",
    r"\p{IsArmenian}": "բգդզթլկհմնպսվտր",
    "[აეიოუ]": "აეიოუ",
    r"\p{IsGeorgian}": "ბგდვზთკლმნპრსტ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Uncased letters are not word characters here, because their scripts put no spaces around numbers or addresses.
_ALNUM = r"\p{LC}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}(?:\p{Ll}{0,3}['’]?\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? ?"""
)
_SECRET_CHARACTER = r"[\w+/.@#$%&*!-]"
_SECRET = rf"{_SECRET_CHARACTER}{{5,}}[A-Za-z0-9]"
# Colons also occur in prose, so a secret after a colon requires a digit, either nearby or anywhere in the value.
_DIGIT_LOOKAHEAD = rf"""(?=\S{{0,40}}\d|["']?{_SECRET_CHARACTER}*\d)"""
_HEXTET = r"\p{XDigit}{1,4}"
_STREET = rf"{_NAME}(?: {_NAME}){{0,2}}"
_STREET_PREPOSITION = "(?:(?:de la|de|del|des|du) )?"
# Do not match the leading digits of a longer number, such as a phone number.
_HOUSE_NUMBER = r"\d{1,3}+(?![.-]\d| \d{3}\b)"


class PiiPattern(NamedTuple):
    """A pattern for one ``kind`` of PII. ``value`` is replaced, while ``before`` and ``after`` are preserved."""

    kind: str
    before: str
    value: str
    after: str = ""


PII_PATTERNS = (
    PiiPattern(
        "email",
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}\.){{0,8}}[{_ALNUM}-]{{1,63}}",
        r"\.\p{LC}{2,24}",
    ),
    PiiPattern(
        "secret", rf"""{_SECRET_LABEL}(?:= ?|: ?{_DIGIT_LOOKAHEAD})["']?""", _SECRET
    ),
    PiiPattern(
        "secret",
        "AKIA|ASIA|gh[pousr]_|hf_|sk-|[rs]k_(?:live|test)_",
        "[A-Za-z0-9]{16,}",
    ),
    PiiPattern(
        "secret", "AIza|github_pat_|glpat-|xox[abprs]-", r"[\w-]{15,}[A-Za-z0-9]"
    ),
    PiiPattern("secret", r"Bearer (?=\S*\d)(?:eyJ)?", r"[\w+/.~-]{15,}[A-Za-z0-9]"),
    PiiPattern("secret", "eyJ", r"(?:[\w-]{8,}+\.){2}[\w-]{7,}[A-Za-z0-9]"),
    PiiPattern(
        "iban", "", r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?"
    ),
    PiiPattern(
        "card", r"(?<!\d\.)", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"
    ),
    PiiPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    PiiPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"),
    PiiPattern("ipv6", "", rf"{_HEXTET}+(?::{_HEXTET}){{7}}"),
    # Require a global or local prefix on compressed addresses to avoid matching identifiers in source code.
    PiiPattern(
        "ipv6",
        "(?=[23]|(?i:fd|fe80))",
        rf"\p{{XDigit}}{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
    ),
    PiiPattern("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    PiiPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    PiiPattern(
        "phone",
        r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
    ),
    PiiPattern(
        "street",
        "",
        rf"\d{{1,5}} {_STREET}",
        " (?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St)",
    ),
    PiiPattern(
        "street",
        f"(?:Avenida|Avinguda|Calle|Carrer|Paseo|Passeig) {_STREET_PREPOSITION}",
        f"{_STREET},? {_HOUSE_NUMBER}",
    ),
    PiiPattern(
        "street",
        rf"\d{{1,4}},? (?:avenue|boulevard|rue) {_STREET_PREPOSITION}",
        _STREET,
    ),
    PiiPattern(
        "street",
        "",
        r"\p{Lu}\p{Ll}{2,30}",
        f"(?:allee|gasse|platz|strasse|straße|weg) {_HOUSE_NUMBER}",
    ),
)


def _any_of(alternatives: list[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


_GIVEN_NAME = _any_of(
    [name.capitalize() for names in GIVEN_NAMES.values() for name in names.split()]
)
_STRUCTURED_PII = _any_of(
    [f"(?:{before})(?:{value})(?:{after})" for _, before, value, after in PII_PATTERNS]
)
_TITLE = rf"{_any_of(TITLES)}\.?"
_INITIAL_OR_PARTICLE = _any_of([r"\p{Lu}\.", *PARTICLES])
# The lookaheads avoid evaluating the long alternations on ordinary words.
_TITLED = rf"(?:{_TITLE} ){{1,3}}"
_UNTITLED = rf"(?=\p{{L}}++ (?:\p{{Lu}}|{_INITIAL_OR_PARTICLE} )){_GIVEN_NAME} "
# A name ends where another person mention or another kind of PII begins.
_ADDITIONAL_NAME = rf" (?:{_INITIAL_OR_PARTICLE} ){{0,2}}(?=\p{{Lu}})(?!{_TITLE} |{_STRUCTURED_PII}){_NAME}"
PERSON = rf"(?=[\p{{Lu}}г])(?:{_TITLED}|{_UNTITLED})(?:{_INITIAL_OR_PARTICLE} ){{0,3}}{_NAME}(?:{_ADDITIONAL_NAME}){{0,4}}"
# Words in a person mention that are not replaced.
PRESERVED_WORD = rf"^(?:{_TITLE}|{_INITIAL_OR_PARTICLE})$"
# Matches any PII mention. The group is left open so that a document's known names can be appended as alternatives.
MENTION_PREFIX = rf"(?<![{_ALNUM}])(?:{_STRUCTURED_PII}|{PERSON}"
MENTION_SUFFIX = rf")(?![{_ALNUM}])"
