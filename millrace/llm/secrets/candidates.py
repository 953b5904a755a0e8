"""High-recall detection of candidate credentials, and feature extraction for classifying them."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Set
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_CHARS = 60
NEIGHBOURS = 3
HASHED_WORDS = 8
SHORTEST_WORD, LONGEST_WORD = 3, 12

# Documented key and token prefixes for some issuers.
ISSUER_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "hf_",
        "npm_",
    ),
    *("sk-", "sk_live_", "rk_live_", "xoxb-", "xoxp-", "eyJ"),
)
PEM_HEADER_PREFIX = "-----BEGIN "

# Context keywords that indicate credentials, non-sensitive identifiers and placeholder values.
SECRET_WORDS = """password passwd pwd pass passphrase secret token key apikey credential credentials
    auth authorization bearer passwort kennwort passe clave contraseña""".split()
HARMLESS_WORDS = """commit sha md hash checksum digest etag id uuid guid version revision url path
    file name host port date time order invoice card phone email isbn public fingerprint""".split()
DUMMY_WORDS = (
    """example sample dummy fake placeholder your change changeme here insert todo
    redacted none null true false required optional string value""".split()
)
# These also refer to map keys and text tokens, so they are weak evidence of a passphrase.
AMBIGUOUS_WORDS = ["key", "token"]
PASSPHRASE_WORDS = [word for word in SECRET_WORDS if word not in AMBIGUOUS_WORDS]
# Path keywords for tests and docs, configuration files, and generated checksum files.
PATH_KINDS = (
    "test tests spec fixtures mock example examples sample docs readme".split(),
    "env config settings secrets credentials deploy prod properties ini yaml yml".split(),
    "lock sum checksums manifest vendor min".split(),
)

_PREFIXES = "|".join(ISSUER_PREFIXES)
# Matches every text that contains a candidate, and is much faster than full extraction.
CANDIDATE_PREFILTER_PATTERN = f"[0-9=:]|{PEM_HEADER_PREFIX}|{_PREFIXES}"
_CANDIDATE = re.compile(
    rf"""
      (-----BEGIN[A-Z ]+PRIVATE\ KEY[A-Z ]*-----
        (?: (?:[^-]|-(?!----))*+ -----END[A-Z ]+----- | (?:\s+[A-Za-z0-9+/=]{{16,}})* ))
    | :// [^\s:/@]*+ : ([^\s/@]++) (?=@)
    | (?: :=|=>|=|:(?!//) ) [ \t]*+ (?:(?:Bearer|Basic)\ )?+
        (?: "([^\s":]{{6,}}+)" | '([^\s':]{{6,}}+)'
          | (?! \w++ (?:://|=[\w"']) ) ([^\s"'&,;]{{6,}}(?<![.)])) )
    | (?<![\w+/-]) (?= {_PREFIXES} | [A-Za-z_+/-]*+[0-9] )
        ( [A-Za-z0-9_+/-]{{16,}}+ (?:\.[A-Za-z0-9_-]{{8,}}+)*+ (?:={{1,2}}(?![\w"'=]))? )
    """,
    re.VERBOSE,
)
_SCHEME = "(?:(?:Bearer|Basic) )?+"
_ASSIGNMENT = re.compile(rf"(?::=|=>|==+(?=\s)|=|:(?!//))[ \t]*+{_SCHEME}")
_REVERSED_KEY = re.compile(r"""[ \t]*+["'\]]*+([\w.-]*+)["']?(?P<listed>[?&,;({])?""")
_QUOTED = re.compile(
    rf"""("{{3}}|'{{3}}|["'`]){_SCHEME}(?P<value>(?:\\.|(?!\1).)*+)\1"""
)
_RUN = re.compile(r"""["']*+(?P<value>\S*)""")
# In a query string or similar delimited list, a value ends where the next field begins.
_FIELD = re.compile(r"""["']*+(?P<value>(?:(?![&,;]["']?[\w.-]++["']?[=:])\S)*+)""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\dA-Z_]+")
# Character class of each byte: lowercase, uppercase, digit or other.
_CHAR_CLASSES = np.array(
    [
        [c.islower(), c.isupper(), c.isdigit(), True].index(True)
        for c in map(bytes, zip(range(256)))
    ]
)


class Candidate(NamedTuple):
    """A possible credential ``value`` with its surrounding context and document path."""

    path: str
    before: str
    value: str
    after: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (offset, candidate) for private keys, URL passwords, assigned values and long tokens.

    The full value of a secret-named key is yielded before any candidates nested within it.
    """
    spans = {match.span(match.lastindex) for match in _CANDIDATE.finditer(text)}
    for start, end in sorted(
        {*spans, *_find_secret_value_spans(text)}, key=lambda span: (span[0], -span[1])
    ):
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Candidate(path, before, text[start:end], after)


def features(candidate: Candidate, dictionary: Set[str]) -> list[float]:
    """Extract length, character transition, dictionary coverage, path and context features."""
    path, before, value, after = candidate
    prev_words = _split_words(before)[-NEIGHBOURS:]
    next_words = _split_words(after)[:NEIGHBOURS]
    return [
        len(value),
        *_character_features(value),
        _dictionary_coverage(value.lower(), dictionary),
        value.count(" "),
        _contains_any(PASSPHRASE_WORDS, prev_words[-2:]),
        value.startswith((*ISSUER_PREFIXES, PEM_HEADER_PREFIX)),
        value.startswith(tuple("$<[{%(*")),
        *(_contains_any(keywords, _split_words(path)) for keywords in PATH_KINDS),
        *_hashed_word_features(_split_words(path)),
        *(
            _contains_any(keywords, words)
            for keywords in (SECRET_WORDS, HARMLESS_WORDS, DUMMY_WORDS)
            for words in (prev_words[-1:], prev_words, next_words, _split_words(value))
        ),
        *_hashed_word_features(prev_words[-1:]),
        before.rstrip("\"' \t").endswith(("=", ":", "=>")),
        before.endswith(("'", '"')),
        before.endswith(":") and after.startswith("@"),
    ]


def _find_secret_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of the quoted string or non-whitespace run after each secret-named key."""
    keys = chain(_find_secret_keys(text), [(len(text), len(text), False)])
    for (_, start, in_list), (
        next_key_start,
        next_value_start,
        next_in_list,
    ) in pairwise(keys):
        if match := _QUOTED.match(text, start):
            value = match["value"]
        else:
            end = next_key_start if next_in_list else next_value_start
            match = (_FIELD if in_list else _RUN).match(text, start, max(start, end))
            value = match["value"].rstrip(".,;)\"'")
        if value:
            yield match.start("value"), match.start("value") + len(value)


def _find_secret_keys(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield (key offset, value offset, whether in a delimited list) for each secret-named key."""
    for op in _ASSIGNMENT.finditer(text):
        key = _REVERSED_KEY.match(
            text[max(0, op.start() - CONTEXT_CHARS) : op.start()][::-1]
        )
        if any(
            word.endswith(tuple(SECRET_WORDS)) for word in _split_words(key[1][::-1])
        ):
            yield op.start() - key.end(), op.end(), bool(key["listed"])


def _character_features(value: str) -> list[float]:
    """Compute character class and transition frequencies, and randomness measures like entropy."""
    codes = np.frombuffer(value.encode(), np.uint8)
    classes = _CHAR_CLASSES[codes]
    num_transitions = max(1, len(codes) - 1)
    transitions = (
        np.bincount(4 * classes[:-1] + classes[1:], minlength=16) / num_transitions
    )
    frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *np.bincount(classes, minlength=4) / len(codes),
        *transitions,
        1 - transitions[::5].sum(),
        (np.abs(np.diff(codes.astype(int))) <= 1).sum() / num_transitions,
        -sum(p * math.log2(p) for p in frequencies),
        len(re.findall("[0-9a-fA-F]", value)) / len(value),
    ]


def _dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of characters in dictionary words, using greedy longest matching."""
    covered = 0
    for letters in re.findall(rf"[^\W\d_]{{{SHORTEST_WORD},}}", value):
        pos = 0
        while pos < len(letters):
            sizes = range(min(LONGEST_WORD, len(letters) - pos), SHORTEST_WORD - 1, -1)
            size = next(
                (size for size in sizes if letters[pos : pos + size] in dictionary), 0
            )
            covered, pos = covered + size, pos + max(1, size)
    return covered / len(value)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _contains_any(keywords: list[str], words: list[str]) -> bool:
    return not set(words).isdisjoint(keywords)


def _hashed_word_features(words: list[str]) -> list[bool]:
    """Apply feature hashing so the random forest can learn words outside the keyword lists."""
    buckets = {zlib.crc32(word.encode()) % HASHED_WORDS for word in words}
    return [bucket in buckets for bucket in range(HASHED_WORDS)]
