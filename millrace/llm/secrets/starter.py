"""Synthetic labelled findings to train on until a team has labelled its own.

All values are randomly generated to resemble credentials or common false positives. They are
embedded in words from the corpus and extracted by the same candidate search used for scanning.
"""

import base64
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.secrets.candidates import (
    AMBIGUOUS_WORDS,
    DUMMY_WORDS,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    PEM_HEADER_PREFIX,
    PASSPHRASE_WORDS,
    PATH_KINDS,
    SECRET_WORDS,
    find_candidates,
)

HEX = "0123456789abcdef"
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
ALPHANUMERIC = string.ascii_letters + string.digits
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}"',
)
QUOTED_ASSIGNMENT_TEMPLATES = tuple(
    template for template in ASSIGNMENT_TEMPLATES if not template.endswith("}")
)


def generate_starter_findings(
    spark: SparkSession, words: Sequence[str], count: int = 8000
) -> DataFrame:
    """Generate about ``count`` synthetic findings.

    The columns are ``path``, ``before``, ``value``, ``after`` and ``is_secret``.
    """
    generator = _FindingGenerator(words)
    rows = [finding for _ in range(count) for finding in generator.findings()]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator:
    """Generates short snippets containing one value each, with a fixed seed for reproducibility."""

    def __init__(self, words: Sequence[str]):
        self.random = Random(0)
        neutral_words = sorted(set(words) - {*SECRET_WORDS, *DUMMY_WORDS})
        self.words = neutral_words + [
            self.code(string.ascii_lowercase, 2, 9) for _ in range(200)
        ]

    def findings(self) -> Iterator[dict]:
        """Generate a snippet and yield its first candidate, if any, with its label."""
        is_secret = self.random.random() < 0.45
        phrase = self.credential() if is_secret else self.look_alike()
        suffix = self.pick(
            "", "", "", ".", ",", self.pick(*"!#$%*") * self.random.randint(1, 3)
        )
        text = f"{self.prose()}{self.pick(' ', ' ', chr(10))}{phrase}{suffix} {self.prose()}"
        path_parts = [self.pick(*self.pick(*PATH_KINDS)), self.word(), self.word()]
        path = "/".join(self.random.sample(path_parts, self.random.randint(0, 3)))
        for _, candidate in find_candidates(text, path):
            yield {**candidate._asdict(), "is_secret": is_secret}
            break

    def credential(self) -> str:
        match self.random.randrange(15):
            case 0 | 1 | 2:
                key = self.issued_key()
                return self.pick(key, key, self.assigned(SECRET_WORDS, key))
            case 3:
                return self.address(self.pick(self.password(), self.random_code()))
            case 4:
                pem_label = (
                    f"{self.pick('', 'RSA ', 'EC ', 'OPENSSH ')}PRIVATE KEY-----"
                )
                body = base64.encodebytes(
                    self.random.randbytes(self.random.randint(30, 900))
                )
                return f"{PEM_HEADER_PREFIX}{pem_label}\n{body.decode()}-----END {pem_label}"
            case 5:
                prefix = self.pick(
                    "Authorization: Bearer", f"{self.pick(*SECRET_WORDS)} is"
                )
                return f"{self.pick(prefix, self.pick(*SECRET_WORDS))} {self.random_code()}"
            case 6 | 7:
                return self.assigned(SECRET_WORDS, self.password())
            case 8:
                return self.assigned(SECRET_WORDS, self.punctuated_password())
            case 9 | 10:
                return self.assigned(
                    PASSPHRASE_WORDS, self.passphrase(), QUOTED_ASSIGNMENT_TEMPLATES
                )
        return self.assigned(SECRET_WORDS, self.random_code())

    def look_alike(self) -> str:
        match self.random.randrange(14):
            case 0 | 1:
                value = self.pick(self.random_code(), self.identifier())
                return self.assigned(HARMLESS_WORDS, value)
            case 2:
                return f"{self.pick(*HARMLESS_WORDS)} {self.random_code()}"
            case 3 | 4:
                placeholder = self.stub()
                return self.pick(
                    self.assigned(SECRET_WORDS, placeholder), self.address(placeholder)
                )
            case 5:
                return self.assigned(
                    SECRET_WORDS, self.pick(self.stub(), self.phrase())
                )
            case 6:
                value = self.pick(self.word(), self.phrase(), self.identifier())
                return self.assigned([self.word()], value)
            case 7:
                return self.assigned(
                    SECRET_WORDS, self.prompt(), QUOTED_ASSIGNMENT_TEMPLATES
                )
            case 8 | 9:
                return self.assigned(SECRET_WORDS, self.short_value())
            case 10:
                return self.assigned(
                    AMBIGUOUS_WORDS, self.prose(), QUOTED_ASSIGNMENT_TEMPLATES
                )
        return self.identifier()

    def issued_key(self) -> str:
        prefix = self.pick(*ISSUER_PREFIXES)
        if prefix.isupper():
            return prefix + self.code(
                self.pick(
                    UPPER_ALPHANUMERIC, UPPER_ALPHANUMERIC, string.ascii_uppercase
                ),
                16,
                16,
            )
        return prefix + self.code(
            self.pick(ALPHANUMERIC, ALPHANUMERIC, HEX, string.ascii_letters), 20, 60
        )

    def random_code(self) -> str:
        return self.code(
            self.pick(
                HEX,
                HEX,
                HEX.upper(),
                UPPER_ALPHANUMERIC,
                ALPHANUMERIC,
                ALPHANUMERIC + "+/",
            ),
            12,
            64,
        )

    def password(self) -> str:
        weak_password = self.word().title() + self.code(string.digits + "!#", 2, 5)
        return self.pick(
            weak_password,
            self.code(ALPHANUMERIC + "!#$%*", 8, 20),
            self.code(ALPHANUMERIC, 8, 20),
        )

    def punctuated_password(self) -> str:
        symbols = self.code(self.pick("&,;:", string.punctuation), 1, 3)
        return self.code(ALPHANUMERIC, 2, 8) + "".join(
            symbol + self.code(ALPHANUMERIC, 1, 8) for symbol in symbols
        )

    def passphrase(self) -> str:
        words = [self.word() for _ in range(self.random.randint(1, 5))]
        words.append(self.pick(self.word(), self.word(), self.word(), self.password()))
        return self.pick(str, str, str.capitalize, str.title)(" ".join(words))

    def prompt(self) -> str:
        """Generate text resembling a credential prompt or validation error."""
        keywords = [self.pick(*SECRET_WORDS), self.pick(*DUMMY_WORDS)]
        words = [self.word() for _ in range(self.random.randint(1, 4))]
        words += self.random.sample(keywords, self.random.randint(1, 2))
        self.random.shuffle(words)
        return self.pick(str, str.capitalize)(" ".join(words))

    def short_value(self) -> str:
        """Generate a word, variable, number or bracket that might follow a key in prose or code."""
        alphabet = self.pick(string.ascii_lowercase, string.digits, "{}[]|>-")
        return self.pick(
            self.word(), self.word().title(), *[self.code(alphabet, 1, 3)] * 2
        )

    def stub(self) -> str:
        """Generate a dummy credential: a placeholder, masked value or variable reference."""
        name = self.pick(*"_-").join(
            [self.pick(*DUMMY_WORDS), self.pick(*SECRET_WORDS)]
        )
        template = self.pick("{}", "<{}>", "[{}]", "${{{}}}", "${}", "settings.{}")
        placeholder = template.format(
            self.pick(name, name.upper(), self.pick(*DUMMY_WORDS).upper())
        )
        mask = self.code(self.pick(*"x*X0"), 6, 40)
        return self.pick(placeholder, placeholder, self.pick(*DUMMY_WORDS), mask)

    def identifier(self) -> str:
        """Generate a long non-secret value with digits: a checksum, number, UUID, name or URL."""
        number = self.code(string.digits, 1, 4)
        return self.pick(
            self.code(self.pick(HEX, HEX, HEX.upper()), 16, 64),
            self.code(string.digits, 13, 24),
            "-".join(
                self.code(string.digits, 2, 4) for _ in range(self.random.randint(3, 6))
            ),
            str(uuid.UUID(int=self.random.getrandbits(128))),
            self.phrase() + number,
            f"https://{self.word()}.example/{self.phrase()}/{number}",
        )

    def assigned(
        self,
        names: Sequence[str],
        value: str,
        templates: Sequence[str] = ASSIGNMENT_TEMPLATES,
    ) -> str:
        name = self.pick("", "", f"{self.word()}_") + self.pick(*names)
        return self.pick(*templates).format(self.pick(name, name, name.upper()), value)

    def address(self, password: str) -> str:
        url = f"{self.pick('https', 'postgres')}://{self.word()}:{password}@{self.word()}.example"
        return self.pick(url, self.assigned(["url", "host", self.word()], url))

    def phrase(self) -> str:
        apply_case = self.pick(str.lower, str.lower, str.title, str.upper)
        words = [apply_case(self.word()) for _ in range(self.random.randint(1, 5))]
        return self.pick("", "_", "-", "/").join(words)

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(self.random.randint(0, 6)))

    def code(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def word(self) -> str:
        return self.random.choice(self.words)

    def pick(self, *options):
        return self.random.choice(options)
