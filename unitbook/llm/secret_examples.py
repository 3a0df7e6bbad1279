"""Synthetic training examples for the secret tagger, for when no labelled data is available.

Real secrets should not be stored as training data. Instead, random fake secrets are inserted into
corpus snippets using common leak patterns, along with similar-looking non-secrets as negatives.
"""

import random
import string
import uuid
from collections.abc import Sequence

from unitbook.llm.secret_tagger import Span

_ALPHANUMERIC = string.ascii_letters + string.digits
_OWNERS = (
    "",
    "",
    "api",
    "access",
    "auth",
    "client",
    "db",
    "private",
    "session",
    "signing",
)
_SECRET_NAMES = (
    "key",
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "credential",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "id",
    "version",
    "path",
    "color",
    "timeout",
    "request_id",
)
_WORDS = (
    "summer",
    "dragon",
    "admin",
    "hunter",
    "orange",
    "main",
    "server",
    "report",
    "default",
)
_PREFIXES = (
    "sk_live_",
    "sk-",
    "ghp_",
    "glpat-",
    "xoxb-",
    "npm_",
    "hf_",
    "AKIA",
    "AIza",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    'export {name}="{value}"',
    "--{name} {value}",
    "https://example.com/v1/items?{name}={value}&page=2",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
)
_LEAK_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com:5432/app",
)
_NEGATIVE_TEMPLATES = (
    "{name} = None",
    "{name} = os.environ['{name}']",
    "{name} = settings.{name}",
    "def load(self, {name}):",
    "if not {name}: return False",
    "{name}: ${{{name}}}",
    "enter your {name} to continue",
    "the {name} is required",
    "import org.example.ConnectionPoolManagerFactory;",
    "const sha256Digest = computeMessageDigest(utf8Bytes);",
)


def generate_synthetic_examples(
    snippets: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts with their secret spans. About half contain no secret."""
    rng = random.Random(seed)
    examples = []
    for i in range(count):
        words = snippets[i % len(snippets)].split(" ") if snippets else []
        if rng.random() < 0.25 or not words:
            words = [_generate_negative_example(rng) for _ in range(rng.randrange(3))]
            separator = "\n"
        else:
            separator = " "
        insert_at = rng.randrange(len(words) + 1)
        before = separator.join([*words[:insert_at], ""])
        after = separator.join(["", *words[insert_at:]])
        if rng.random() < 0.5:
            examples.append((before + _generate_negative_example(rng) + after, []))
            continue
        prefix, value, suffix = _generate_positive_example(rng)
        start = len(before + prefix)
        examples.append(
            (before + prefix + value + suffix + after, [(start, start + len(value))])
        )
    return examples


def _generate_positive_example(rng: random.Random) -> tuple[str, str, str]:
    """Return ``(prefix, secret, suffix)``. Only random keys count as secrets without context."""
    if rng.random() < 0.2:
        return "", _random_key(rng), rng.choice(("", "", ".", ","))
    template = rng.choice(_ASSIGNMENT_TEMPLATES + _LEAK_TEMPLATES).replace(
        "{name}", _random_secret_name(rng)
    )
    prefix, suffix = template.split("{value}")
    return prefix, rng.choice((_random_key, _random_key, _random_password))(rng), suffix


def _generate_negative_example(rng: random.Random) -> str:
    kind = rng.randrange(3)
    if kind == 0:
        return rng.choice(_NEGATIVE_TEMPLATES).format(name=_random_secret_name(rng))
    word, other = rng.sample(_WORDS, 2)
    value = rng.choice(
        (
            word,
            _random_digits(rng, rng.randrange(1, 20)),
            f"{word}.{_random_digits(rng, 2)}@mail{_random_digits(rng, 1)}.example.com",
            f"+1 ({_random_digits(rng, 3)}) 555-{_random_digits(rng, 4)}",
            f"{_random_digits(rng, 3)}-{_random_digits(rng, 2)}-{_random_digits(rng, 4)}",
            f"20{_random_digits(rng, 2)}-0{_random_digits(rng, 1)}-1{_random_digits(rng, 1)}T10:{_random_digits(rng, 2)}:00Z",
            ".".join(str(rng.randrange(256)) for _ in range(rng.choice((3, 4)))),
            f"https://www.example.org/{word}/{other}_{_random_digits(rng, 4)}.html",
            f"/usr/local/{word}/lib64/{other}.so",
            f"get{word.title()}{other.title()}Configuration",
            str(uuid.UUID(int=rng.getrandbits(128))),
        )
    )
    template = rng.choice(_ASSIGNMENT_TEMPLATES) if kind == 1 else "{value}"
    return template.format(name=rng.choice(_NON_SECRET_NAMES), value=value)


def _random_secret_name(rng: random.Random) -> str:
    prefix = rng.choice(_OWNERS)
    name = rng.choice(_SECRET_NAMES)
    full_name = f"{prefix}{rng.choice('__-.')}{name}" if prefix else name
    return rng.choice((full_name, full_name, full_name.upper(), prefix + name.title()))


def _random_key(rng: random.Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    length = rng.randrange(20, 49)
    return rng.choice(
        (
            random_string("0123456789abcdef", rng.choice((32, 40, 64))),
            random_string(_ALPHANUMERIC, length),
            random_string(string.ascii_uppercase + string.digits, length),
            random_string(_ALPHANUMERIC, 4)
            + random_string(_ALPHANUMERIC + "+/", length)
            + "=" * rng.randrange(3),
            rng.choice(_PREFIXES) + random_string(_ALPHANUMERIC, length),
            "eyJ" + ".".join(random_string(_ALPHANUMERIC, length) for _ in range(3)),
        )
    )


def _random_password(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return "".join(rng.choices(_ALPHANUMERIC, k=rng.randrange(8, 17)))
    word = rng.choice(_WORDS)
    prefix = rng.choice((word, word.title())) + rng.choice(("", "", "!", "#", "_"))
    return prefix + _random_digits(rng, rng.randrange(1, 5))


def _random_digits(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.digits, k=length))
