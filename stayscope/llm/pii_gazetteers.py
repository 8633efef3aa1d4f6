"""Lowercase word lists used by the gazetteer and context labelers."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _word_set(
    """alice amanda ana andrea andreas andrew anna anne anthony antonio barbara bob brian carlos
    carmen carol catherine charles christopher claire daniel david elena elizabeth emily emma eric
    francisco françois george hans helen isabel jacques james jane javier jean jennifer jessica john
    josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía luis lukas manuel
    margaret maria marie maría mary matthew michael michel miguel monika nancy nathalie nicolas
    olivia pablo patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan
    steven susan thomas ursula william wolfgang"""
)
SURNAMES = _word_set(
    """adams allen anderson baker bauer becker bernard brown campbell clark davies davis díaz doe
    dubois dupont durand evans fernández fischer garcia garcía gómez gonzález harris hernández
    hoffmann jackson johnson jones koch laurent lee lefebvre leroy lewis lopez lópez martin martinez
    martínez meyer miller moore moreau müller nguyen patel pérez petit richter roberts robinson
    rodriguez rodríguez sánchez schmidt schneider schulz scott smith taylor thompson wagner walker
    weber williams wilson wright"""
)
# Suffixes of street addresses and of place or organisation names.
STREET_WORDS = _word_set(
    "avenue ave boulevard blvd court drive lane place road rd square st street way"
)
INSTITUTION_WORDS = _word_set(
    """airport bank bridge center centre church city college company county foundation group
    hospital hotel inc institute library ltd museum park river school station university"""
)
TOP_LEVEL_DOMAINS = _word_set("com org net edu gov info io uk de fr es eu ca us")

# Prefixes used by major card networks and common access token formats.
CARD_PREFIXES = (
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "34",
    "37",
    "30",
    "36",
    "38",
    "35",
    "6011",
    "65",
)
TOKEN_PREFIXES = (
    "akia",
    "aiza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords that indicate a span's kind when they appear shortly before it.
CONTEXT_KEYWORDS = {
    "email": _word_set("email mail mailto contact write reach correo courriel kontakt"),
    "ip": _word_set("ip ipv4 ipv6 address host server client login"),
    "card": _word_set(
        "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta"
    ),
    "phone": _word_set(
        "phone telephone tel call mobile cell fax dial telefon téléphone teléfono"
    ),
    "national_id": _word_set("ssn social security taxpayer"),
    "iban": _word_set("iban account bank transfer konto compte cuenta"),
    "secret": _word_set(
        "token key secret password passwd bearer apikey credential passwort clave"
    ),
    "address": _word_set(
        "address lives live living resides ship deliver adresse dirección"
    ),
    "name": _word_set(
        "mr mrs ms miss dr prof dear name named signed herr frau mme monsieur señor sra"
    ),
}
# Keywords that indicate a non-personal number or identifier.
NEGATIVE_CONTEXT_KEYWORDS = _word_set(
    """version release build isbn issn doi order invoice serial sku part model tracking ticket
    ref commit checksum sha md5 hash uuid timestamp pages"""
)
