"""Word lists and alphabets for detecting person and street names and generating surrogates."""

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Catherine Chloé Claudia Elena Elizabeth "
        "Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
        "Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael "
        "Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan "
        "Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that mark the following capitalized word as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Particles that precede a surname or street name. They are preserved in surrogates.
PARTICLES = "da de del den der des di du la le van von".split()

# Stop words that are capitalized in headings. They terminate a name match.
FUNCTION_WORDS = (
    "And Are As At But By Der Die Et For From Has In Is Of On Or Says That The To Und Was With"
).split()

# Street types, grouped by position: 12 Elm Street, 12 rue Vaneau, Calle Mayor 12, Elmweg 12.
STREETS_AFTER_NAME = "Avenue Boulevard Drive Lane Road Street".split()
STREETS_AFTER_NUMBER = "avenue boulevard chemin impasse rue".split()
STREETS_BEFORE_NAME = "Avenida Calle Paseo Plaza".split()
STREET_SUFFIXES = "allee gasse platz strasse straße weg".split()

# Surname suffixes that are preserved because they indicate gender or descent.
SURNAME_ENDINGS = (
    "dóttir son ska ski ova eva ов ова ев ева ин ина ский ская ος ου ης".split()
)

# Character substitution classes that keep a surrogate pronounceable and in its original script.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çñčćďłńňřśšžż",
    "аеиоуыэюяё",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
