"""Generate synthetic secrets and hard negatives to train the tagger on formats no pattern covers.

All values are randomly generated; only the public credential formats are real.
"""

import re
import string
import uuid
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# Recognizable credential formats, as (prefix, alphabet, length of the random part).
_SECRET_FORMATS = (
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 40),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("AIza", _URL_SAFE, 35),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("eyJ", _URL_SAFE + ".", 90),
    ("", _ALPHANUMERIC + "+/", 40),
    ("", _ALPHANUMERIC, 32),
    ("", _HEX, 40),
)
_SECRET_NAMES = (
    "access_key api_key auth client_secret credential DB_PASS passphrase password private_key pwd "
    "SECRET_KEY token"
).split()
_NON_SECRET_NAMES = (
    "build colour date file_name host id name path port request_id user version".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://admin:{value}@db.example.com/main",
    "login --password {value}",
    "the password is {value}",
)


def inject_secrets(
    text: str, rng: Random, count: int = 2
) -> tuple[str, list[tuple[int, int]]]:
    """Insert `count` secrets and `count` hard negatives; return the text and the secrets' spans."""
    offsets = [0, *(match.end() for match in re.finditer(r"\s+", text))]
    result, spans, cursor = "", [], 0
    labels = rng.sample([True, False] * count, 2 * count)
    for offset, is_secret in zip(sorted(rng.choices(offsets, k=2 * count)), labels):
        template, value = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        prefix, _, suffix = template.partition("{value}")
        result += text[cursor:offset] + prefix
        if is_secret:
            spans.append((len(result), len(result) + len(value)))
        result += value + suffix + rng.choice(" \n")
        cursor = offset
    return result + text[cursor:], spans


def _generate_secret(rng: Random) -> tuple[str, str]:
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice(_SECRET_NAMES)
    )
    template = rng.choice([assignment, assignment, rng.choice(_SECRET_TEMPLATES)])
    if rng.random() < 0.3:
        return template, _random_text(rng, _ALPHANUMERIC, rng.randint(8, 20))
    prefix, alphabet, length = rng.choice(_SECRET_FORMATS)
    return rng.choice([template, "{value}"]), prefix + _random_text(
        rng, alphabet, length
    )


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    def random_digits(length: int) -> str:
        return _random_text(rng, string.digits, length)

    names = rng.sample(_NON_SECRET_NAMES, 4)
    values = (
        random_digits(rng.randint(1, 19)),
        ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
        f"+{random_digits(1)} ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
        f"20{random_digits(2)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:{random_digits(2)}Z",
        f"{names[0]}.{random_digits(2)}@{names[1]}{random_digits(1)}.example.com",
        f"https://example.com/{names[0]}/{names[1]}?page={random_digits(2)}",
        str(uuid.UUID(int=rng.getrandbits(128))),
        _random_text(rng, _HEX, rng.randint(6, 8)),
        "get" + "".join(name.title() for name in names[: rng.randint(1, 4)]),
        "_".join(names[:3]).upper(),
        f"the {rng.choice(_SECRET_NAMES)} is {rng.choice(['missing', 'required', 'wrong'])}",
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).replace("{name}", names[3])
    return rng.choice([assignment, "{value}"]), rng.choice(values)


def _random_text(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
