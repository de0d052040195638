"""Name lists by script and gender, used to detect person names and generate surrogate ones."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NameStyle:
    """Name data for one gender and Unicode script. Lists are stored as space-separated strings.

    A surname has this style if it is written in the script and matches `surname_pattern`. A surrogate surname
    consists of one or more `stems` followed by one of the `endings`.
    """

    script: str
    gender: str
    given_names: str
    surname_pattern: str
    stems: str
    endings: str


# Honorifics in English, French, German and Spanish.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Stems for surrogate surnames, plus gender-neutral endings for the Latin script.
_LATIN_STEMS = "al ash bar bel bran car dal el far gar hal har kel lan mar mor nor pen ral sel tal wal wes win"
_LATIN_ENDINGS = "by den field ford ham ley man more son ton well wood"
_CYRILLIC_STEMS = "бел бор вол гор дуб зим кар лад мал мир нов род сав тар фил чер"
_GREEK_STEMS = "αλεξ βασιλ γεωργ δημητρ θεοδωρ καλ λαμπρ μακρ νικολ παπαδ πετρ σταυρ"

# Common given names, excluding those that are also ordinary words. The last style for each script is the fallback
# for surnames that match no other style.
STYLES = (
    NameStyle(
        "Cyrillic",
        "female",
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "(ва|на|ая)$",
        _CYRILLIC_STEMS,
        "ева ина ова ская",
    ),
    NameStyle(
        "Cyrillic",
        "male",
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
        "",
        _CYRILLIC_STEMS,
        "ев ин ов ский",
    ),
    NameStyle(
        "Greek",
        "female",
        "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        "[^ς]$",
        _GREEK_STEMS,
        "άκη ίδου οπούλου",
    ),
    NameStyle(
        "Greek",
        "male",
        "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        "",
        _GREEK_STEMS,
        "άκης ίδης όπουλος",
    ),
    NameStyle(
        "Latin",
        "female",
        "Alice Anna Barbara Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary María Monika Olivia Patricia Sabine Sarah "
        "Sophie Susan Ursula",
        "(ová|ova|ska|dóttir)$",
        _LATIN_STEMS,
        "ova ska",
    ),
    NameStyle(
        "Latin",
        "male",
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John Joseph José "
        "Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan "
        "Thomas William",
        "",
        _LATIN_STEMS,
        _LATIN_ENDINGS,
    ),
)
