"""Latin, Cyrillic and Greek name reference data for PII detection and surrogate generation."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
UNKNOWN = "given_name"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """A writing system's letters and gender-specific suffixes for synthetic names, plus its common given names."""

    consonants: str
    vowels: str
    endings: dict[str, str]
    given_names: dict[str, list[str]]


LATIN = Script(
    "bdfgklmnprstvz",
    "aeiou",
    {FEMALE: "na", MALE: "ro", UNKNOWN: "n", SURNAME: "r"},
    {
        FEMALE: """alice amanda anna barbara camille carmen catherine charlotte claire elena elizabeth emily emma
            fatima hannah helen ingrid isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria
            maría marie mary monika nancy nathalie olivia patricia petra priya rachel sabine sarah sofia sophie susan
            ursula""".split(),
        MALE: """ahmed alejandro andrew anthony antonio brian carlos charles christopher daniel david diego edward
            françois george hans henry jacques james javier john josé joseph juan jürgen kevin klaus luis manuel
            matthew michael miguel mohammed nicolas paul pedro peter philippe pierre richard robert stefan steven
            thomas william wolfgang""".split(),
    },
)
CYRILLIC = Script(
    "бвгдзклмнпрст",
    "аеиоу",
    {FEMALE: "на", MALE: "слав", UNKNOWN: "ша", SURNAME: "р"},
    {
        FEMALE: "анастасия анна дарья екатерина елена ирина мария наталья оксана ольга светлана татьяна юлия".split(),
        MALE: "александр алексей андрей борис владимир дмитрий иван игорь михаил николай павел сергей юрий".split(),
    },
)
GREEK = Script(
    "βγδζκλμνπρτφ",
    "αειο",
    {FEMALE: "να", MALE: "νος", UNKNOWN: "ν", SURNAME: "ρ"},
    {
        FEMALE: "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
        MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης".split(),
    },
)

GENDER_BY_NAME = {
    name: gender
    for script in (LATIN, CYRILLIC, GREEK)
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics that precede a name.
GENDER_BY_TITLE = (
    dict.fromkeys(
        "frau madame miss mlle mme mrs ms señora sra srta госпожа κυρία".split(), FEMALE
    )
    | dict.fromkeys("herr monsieur mr señor sr господин κύριος".split(), MALE)
    | dict.fromkeys("dr prof доктор".split(), UNKNOWN)
)

# Gendered surname suffixes. They are left in the text, so both forms of a surname share one surrogate.
SURNAME_ENDINGS = "ова ева ина ская ов ев ин ский ος ου ης".split()


def detect_script(letter: str) -> Script | None:
    """Return the script of a letter, or None if it is not Latin, Cyrillic or Greek."""
    return {"LATIN": LATIN, "CYRILLIC": CYRILLIC, "GREEK": GREEK}.get(
        unicodedata.name(letter, "").partition(" ")[0]
    )
