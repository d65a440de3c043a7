"""Synthetic training examples for the secret tagger.

Corpora have no labelled secrets, so synthetic ones are injected into real text along with hard negatives. All secrets
are randomly generated, and none is a real credential.
"""

import random
import re
import string

# In a template, {x8-12} expands to 8 to 12 random characters from alphabet x, and {word} to a word from the corpus.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "s": "!#$%&*@",
    "u": string.ascii_letters + string.digits + "-_",
    "U": string.ascii_uppercase + string.digits,
}
_CASES = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}
_PLACEHOLDER = re.compile(r"\{(?:(\w)(\d+)(?:-(\d+))?|(word|Word|WORD))\}")

# Key formats that are secret in any context: generic random strings and the published formats of common services.
_KEY_TEMPLATES = (
    "{h32-64}",
    "{H32-64}",
    "{a20-64}",
    "{l24-40}",
    "{b32-64}",
    "AIza{u35}",
    "AKIA{U16}",
    "eyJ{a16-32}.eyJ{a24-60}.{u43}",
    "ghp_{a36}",
    "glpat-{a20}",
    "sk-{a32-48}",
    "sk_live_{a24}",
    "xoxb-{d11}-{d12}-{a24}",
)

# Values that can only be identified as secrets from their context.
_PASSWORD_TEMPLATES = (
    "{word}{d1-4}",
    "{Word}{d2-4}",
    "{Word}{s1}{d2-4}",
    "{Word}{Word}{d1-2}",
    "{a8-16}",
    "{a4-8}{s1}{a4-8}",
)

# Contexts that indicate a secret ("|" marks its position), and variable names that secrets are assigned to.
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "--password |",
    "my password is |",
    "the password is |",
    "https://{word}:|@{word}.org/{word}",
    "postgres://{word}:|@{word}:{d4}/{word}",
)
_SECRET_NAMES = (
    "access_key",
    "api_key",
    "apikey",
    "auth",
    "client_secret",
    "credentials",
    "db_pass",
    "passphrase",
)
_SECRET_NAMES += (
    "passwd",
    "password",
    "private_key",
    "pwd",
    "secret",
    "secret_key",
    "token",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{}='|'",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
)
_PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN PRIVATE KEY-----\n|\n-----END PRIVATE KEY-----",
    "{b64}\n{b64}\n{b8-60}{a4}",
)

# Hard negatives: non-secret text that resembles secrets in format or context.
_NON_SECRET_NAMES = (
    "{word}",
    "color",
    "date",
    "host",
    "id",
    "name",
    "path",
    "port",
    "timeout",
    "url",
    "user",
    "version",
)
_NON_SECRET_VALUES = (
    "{word}",
    "{word}{word}{word}{word}{word}",
    "{Word}{word}{word}{word}{word}",
    "{WORD}{WORD}{WORD}{WORD}",
    "{Word}{Word}{Word}",
    "{word}{Word}{Word}{Word}",
    "{word}_{word}_{d1-4}",
    "{word}{d1-4}",
    "{Word}{d1-4}",
    "{d1-20}",
    "{d4}-{d2}-{d2}T{d2}:{d2}:{d2}Z",
    "{d4}-{d4}-{d4}-{d4}",
    "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
    "+{d1-2} ({d3}) {d3}-{d4}",
    "v{d1}.{d1-2}.{d1}",
    "#{h6}",
    "{U3-8}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "{WORD}.{d2}@{WORD}{d1}.{WORD}.COM",
    "{word}.{d2}@{word}{d1}.{word}.com",
    "https://{word}.org/{word}/{d1-6}?{word}={d1-3}",
)
_NON_SECRET_PHRASES = (
    "reset your password {word}",
    "a secret {word}",
    "the token is {word}",
    "the key to {word}",
)


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len, word_case = placeholder.groups()
        if word_case:
            return _CASES[word_case](rng.choice(words))
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _sample_statement(rng: random.Random) -> tuple[str, str, bool]:
    """Sample a statement as ``(context_template, value_template, is_secret)``."""
    name = rng.choice(_SECRET_NAMES)
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice((name, name.upper()))
    )
    statements = (
        ("|", rng.choice(_KEY_TEMPLATES), True),
        (assignment, rng.choice(_KEY_TEMPLATES), True),
        (assignment, rng.choice(_PASSWORD_TEMPLATES), True),
        (
            rng.choice(_SECRET_CONTEXT_TEMPLATES),
            rng.choice(rng.choice((_KEY_TEMPLATES, _PASSWORD_TEMPLATES))),
            True,
        ),
        (*_PRIVATE_KEY_TEMPLATE, True),
        ("|", rng.choice(_NON_SECRET_VALUES + _NON_SECRET_PHRASES), False),
        (
            rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(_NON_SECRET_NAMES)),
            rng.choice(_NON_SECRET_VALUES),
            False,
        ),
    )
    return rng.choices(statements, weights=(4, 3, 3, 3, 1, 8, 6))[0]


def inject_synthetic_secrets(
    text: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert random statements between the words of ``text``, or list them on their own as in a config file.

    Return the generated text and the ``(start, end)`` spans of the injected secrets.
    """
    words = re.findall("[A-Za-z]+", text) or ["example"]
    tokens = text.split(" ")
    num_statements = rng.randint(1, 4)
    is_prose = rng.random() < 0.7
    bounds = [
        0,
        *sorted(rng.choices(range(len(tokens) + 1), k=num_statements)),
        len(tokens),
    ]
    segments = [
        " ".join(tokens[start:stop]) if is_prose else ""
        for start, stop in zip(bounds, bounds[1:], strict=False)
    ]
    output, spans = segments[0], []
    for segment in segments[1:]:
        context_template, value_template, is_secret = _sample_statement(rng)
        prefix, suffix = _fill_template(context_template, words, rng).split("|")
        separator = rng.choice("  \n") if is_prose else "\n"
        value = _fill_template(value_template, words, rng)
        output += (separator if output else "") + prefix
        if is_secret:
            spans.append((len(output), len(output) + len(value)))
        output += value + suffix + (separator + segment if segment else "")
    return output, spans
