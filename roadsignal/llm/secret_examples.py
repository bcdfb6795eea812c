"""Generate synthetic training data for the default secret tagger, since real credentials cannot be distributed.

Credentials are random strings in publicly documented formats. They are embedded in prose and config snippets
alongside similar-looking non-secrets (hard negatives).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

# In a template, <x:3-5> expands to three to five characters from alphabet x, and <word> to a random word.
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "m": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
}
# Formats that identify a credential regardless of context.
_KEY_TEMPLATES = (
    "AKIA<U:16> ASIA<U:16> ghp_<m:36> gho_<m:36> github_pat_<m:22>_<m:59> glpat-<u:20> xoxb-<9:12>-<9:13>-<m:24> "
    "sk_live_<m:24> sk-<m:32-48> AIza<u:35> npm_<m:36> SG.<u:22>.<u:43> eyJ<u:17-33>.eyJ<u:20-60>.<u:43> "
    "<m:28-64> <h:32-64>"
).split()
# Values that count as credentials only after a name that indicates a secret.
_VALUE_TEMPLATES = "<m:8-40> <l:10-32> <h:12-40> <U:12-24> <b:40> <b:22>== <b:43>= <word><9:2-4> <m:4-8>!<m:3-8>".split()
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key client_secret auth_token "
    "db_pass credentials"
).split()
_NON_SECRET_NAMES = "name user host port version id date path mode timeout email url title count phone <word>".split()
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "export {}={}",
    "--{}={}",
]
_PHRASE_TEMPLATES = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "with the password {}",
    "use the token {}",
]
# Non-secret strings: addresses, numbers, dates, versions, paths and identifiers.
_HARD_NEGATIVE_TEMPLATES = (
    "<a:4-9>.<9:1-3>@<word><9:0-1>.example.com",
    "+<9:1-2> (<9:3>) <9:3>-<9:4>",
    "<9:1-3>.<9:1-3>.<9:1-3>.<9:1-3>",
    "<9:13-19>",
    "<9:1-8>",
    "<9:3>-<9:2>-<9:4>",
    "20<9:2>-0<9:1>-1<9:1>T1<9:1>:3<9:1>:00Z",
    "v<9:1>.<9:1-2>.<9:1>",
    "<U:2-3>-<U:2-3> <9:1>.<9:1>",
    "https://<word>.example.org/<word>/<word>-<word>?page=<9:1-3>",
    "/usr/<word>/<word><9:0-2>/<word>.txt",
    "<word>_<word>_<word><9:0-2>",
    "get<Word><Word><Word>",
    "<word><word><word>",
    "<word><9:1-4>",
    "<h:8>-<h:4>-4<h:3>-<h:4>-<h:12>",
    "#<h:6>",
)


def _random_word(rng: Random) -> str:
    vowels = "aeiou" if rng.random() < 0.85 else "aeiouéüñ"
    letters = [
        rng.choice(vowels if rng.random() < 0.4 else string.ascii_lowercase)
        for _ in range(20)
    ]
    return "".join(letters[: 1 + int(rng.expovariate(1 / 5))])


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return _random_word(rng) if name == "word" else _random_word(rng).title()
        return "".join(
            rng.choices(
                _ALPHABETS[name],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return re.sub(r"<(\w+)(?::(\d+)(?:-(\d+))?)?>", expand_placeholder, template)


def _random_prose(rng: Random, vocabulary: list[str]) -> str:
    words = rng.choices(vocabulary, k=rng.randint(1, 12))
    if rng.random() < 0.2:
        words[rng.randrange(len(words))] = rng.choice(_SECRET_NAMES)
    styles = rng.choices([str, str.title, str.upper], [16, 3, 1], k=len(words))
    suffixes = rng.choices(
        ["", ",", ".", ":", "!!", "?", " |", "###"],
        [60, 6, 8, 1, 1, 1, 1, 1],
        k=len(words),
    )
    return " ".join(
        style(word) + suffix for word, style, suffix in zip(words, styles, suffixes)
    )


def _random_snippet(rng: Random, is_prose: bool) -> tuple[str, str, str]:
    """Return a snippet as (prefix, credential, suffix). The credential is empty for negative examples."""
    is_secret = rng.random() < 0.45
    is_standalone = rng.random() < (0.6 if is_prose else 0.2)
    name = _fill_template(
        rng.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES), rng
    )
    if is_standalone:
        context = rng.choice(["{}", "{}", "{}", "{}.", "{},", "({})", '"{}"'])
    elif is_secret and rng.random() < 0.15:
        context = rng.choice(_PHRASE_TEMPLATES)
    else:
        context = rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice([str, str, str.upper, str.title])(name), "{}"
        )
    templates = (
        [*_HARD_NEGATIVE_TEMPLATES, "<word>"]
        if not is_secret
        else _KEY_TEMPLATES if is_standalone or rng.random() < 0.3 else _VALUE_TEMPLATES
    )
    (prefix, suffix), value = context.split("{}"), _fill_template(
        rng.choice(templates), rng
    )
    return (prefix, value, suffix) if is_secret else (prefix + value, "", suffix)


def generate_labelled_examples(
    n_texts: int, seed: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield texts with their credential spans as (start, end) code point offsets."""
    rng = Random(seed)
    vocabulary = [_random_word(rng) for _ in range(n_texts)]
    for _ in range(n_texts):
        text, spans, is_prose = "", [], rng.random() < 0.7
        for _ in range(rng.randint(1, 4)):
            prefix, secret, suffix = _random_snippet(rng, is_prose)
            text += f"{_random_prose(rng, vocabulary)} {prefix}" if is_prose else prefix
            spans += [(len(text), len(text) + len(secret))] * bool(secret)
            text += secret + suffix + (" " if is_prose else "\n")
        yield text + (_random_prose(rng, vocabulary) if is_prose else ""), spans
