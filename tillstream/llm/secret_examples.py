"""Synthetic labelled training data for the secret tagger. All credentials are randomly generated."""

from __future__ import annotations

import functools
import random
import string
from collections.abc import Sequence
from typing import NamedTuple

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Config keys for credentials, config keys for non-secret settings, and assignment syntax templates.
_SECRET_NAMES = (
    "password passwd pwd db_pass passphrase secret client_secret secret_key token auth_token access_token api_key"
    " apikey x-api-key access_key aws_secret_access_key private_key credentials auth passwort contraseña"
).split()
_NON_SECRET_NAMES = "id uuid version name user host path file date port url mode title size note".split()
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{}=|",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "{}='|';",
    "export {}=|",
    "--{}=|",
    "{} = |",
)
_KEY_PREFIXES = "ghp_ gho_ ghs_ glpat- sk- sk_live_ sk_test_ rk_live_ xoxb- xoxp- hf_ npm_ pypi- AIza".split()
_HEADER_TEMPLATES = (
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "Bearer |",
    "the password is |",
    "my key is |",
)
_NON_SECRET_VALUES = (
    "true false null none required changeme example reset unknown default".split()
)
_SYLLABLES = [
    first + second
    for first in ("", *"bcdfghklmnprstvw", "th", "st")
    for second in (*"aeioué", "en", "er")
]


class Example(NamedTuple):
    """A text with the start and end offsets of each secret, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


@functools.cache
def made_up_examples(count: int, seed: int = 0) -> tuple[Example, ...]:
    """Generate short prose and config snippets that mix credentials with hard negatives."""
    generator = _ExampleGenerator(seed)
    return tuple(generator.example() for _ in range(count))


class _ExampleGenerator(random.Random):
    def example(self) -> Example:
        text = ""
        spans = []
        is_prose = self.random() < 0.65
        for _ in range(self.randint(1, 4)):
            text += self.prose(self.randint(0, 14 if is_prose else 1))
            for part, is_secret in (
                self.credential() if self.random() < 0.45 else [(self.decoy(), False)]
            ):
                if is_secret:
                    spans.append((len(text), len(text) + len(part)))
                text += part
            text += self.choice((" ", " ", " ", ". ", ", ", "\n")) if is_prose else "\n"
        return Example(text + self.prose(self.randint(0, 3)), spans)

    def credential(self) -> list[tuple[str, bool]]:
        """Generate a credential in context, as consecutive ``(text, is_secret)`` parts."""
        if self.random() < 0.05:
            label = self.choice(
                ("RSA PRIVATE KEY", "PRIVATE KEY", "OPENSSH PRIVATE KEY")
            )
            lines = [
                (part, part != "\n")
                for _ in range(3)
                for part in (self.draw(_BASE64, 40, 70), "\n")
            ]
            return [
                (f"-----BEGIN {label}-----\n", False),
                *lines,
                (f"-----END {label}-----", False),
            ]
        template, secret = self.choice(
            (
                ("|", self.key()),
                ("|", self.key()),
                (self.assignment(_SECRET_NAMES), self.key()),
                (self.assignment(_SECRET_NAMES), self.password()),
                (
                    self.assignment(_SECRET_NAMES),
                    self.choice((self.password(), self.word() + self.word() + "ly")),
                ),
                (
                    self.choice(_HEADER_TEMPLATES),
                    self.choice((self.key(), self.password())),
                ),
                (
                    f"{self.word()}://{self.word()}:|@{self.word()}.example.com/{self.word()}",
                    self.password(),
                ),
            )
        )
        prefix, suffix = template.split("|")
        return [(prefix, False), (secret, True), (suffix, False)]

    def key(self) -> str:
        """Generate a secret that is identifiable by its format."""
        return self.choice(
            (
                self.choice(("AKIA", "ASIA"))
                + self.draw(string.ascii_uppercase + "234567", 16, 16),
                self.choice(_KEY_PREFIXES) + self.draw(_ALPHANUMERIC, 20, 48),
                self.choice(_KEY_PREFIXES) + self.draw(_ALPHANUMERIC, 20, 48),
                f"xoxb-{self.digits(10, 13)}-{self.draw(_ALPHANUMERIC, 24, 24)}",
                ".".join(
                    prefix + self.draw(_ALPHANUMERIC, 16, 60)
                    for prefix in ("eyJ", "eyJ", "")
                ),
                self.draw(_HEX, 32, 64),
                self.draw(_BASE64, 32, 64),
            )
        )

    def password(self) -> str:
        """Generate a secret that is identifiable only from context."""
        return self.choice(
            (
                self.draw(_HEX, 8, 31),
                self.draw(_ALPHANUMERIC, 8, 20),
                self.word().capitalize() + self.word() + self.digits(2, 4),
                self.draw(_ALPHANUMERIC, 4, 9)
                + self.choice("!#$%&*_-.")
                + self.draw(_ALPHANUMERIC, 4, 9),
            )
        )

    def decoy(self) -> str:
        word = self.word()
        other_word = self.word()
        number = self.digits(1, 4)
        value = self.choice(
            (
                f"{word}.{number}@{other_word}{self.digits(0, 1)}.example.com",
                ".".join(self.digits(1, 3) for _ in range(self.randint(2, 4))),
                f"+{self.digits(1, 2)} ({self.digits(3, 3)}) {self.digits(3, 3)}-{self.digits(4, 4)}",
                self.digits(1, 19),
                "-".join(self.draw(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
                f"20{self.digits(2, 2)}-{self.digits(2, 2)}-{self.digits(2, 2)}T{self.digits(2, 2)}:{number}Z",
                f"https://www.{word}.example.org/{other_word}/{number}{self.choice(('', '.html', '?page=2&ref=x'))}",
                self.choice("_-/.").join(
                    self.word() for _ in range(self.randint(2, 5))
                ),
                word
                + "".join(self.word().capitalize() for _ in range(self.randint(1, 3))),
                f"{word.upper()}{self.choice('_-')}{other_word.upper()} {number}",
                "".join(self.word() for _ in range(self.randint(3, 9))),
                self.choice((str.upper, str.capitalize))(
                    "".join(self.word() for _ in range(self.randint(3, 8)))
                ),
                word + number,
                f"{word[:2].upper()}{word[2:]}{self.digits(1, 2)}{other_word.capitalize()}{self.choice(('', '('))}",
                f"{word}{self.digits(1, 2)}{self.choice(('', '.', '_'))}{other_word}",
            )
        )
        return self.choice(
            (
                value,
                value,
                value,
                self.assignment(_NON_SECRET_NAMES).replace("|", value),
                self.assignment([*_NON_SECRET_NAMES, word]).replace(
                    "|", self.choice((value, other_word))
                ),
                self.choice(
                    (
                        self.assignment(_SECRET_NAMES).replace(
                            "|", self.choice(_NON_SECRET_VALUES)[:7]
                        ),
                        f"{self.choice([*_SECRET_NAMES, 'key', 'basic', 'bearer', 'private key'])} {word} {other_word}",
                    )
                ),
            )
        )

    def assignment(self, names: Sequence[str]) -> str:
        """Generate a config assignment with ``|`` as the value placeholder."""
        name = self.choice(names)
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice((name, name, name.upper(), name.title()))
        )

    def prose(self, num_words: int) -> str:
        apply_case = str.upper if self.random() < 0.1 else str
        separators = (
            *[" "] * 14,
            ", ",
            ". ",
            ".\n",
            ": ",
            "-",
            "'",
            "!! ",
            " | ",
            "### ",
            '" ',
        )
        return apply_case(
            "".join(
                self.choice((str, str, str.title))(self.word())
                + self.choice(separators)
                for _ in range(num_words)
            )
        )

    def word(self) -> str:
        return self.draw(_SYLLABLES, 1, 4)

    def digits(self, min_length: int, max_length: int) -> str:
        return self.draw(string.digits, min_length, max_length)

    def draw(self, alphabet: Sequence[str], min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
