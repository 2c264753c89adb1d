"""Splitting rules restated in plain Python for the tests.

They restate the JVM ``String.split`` convention: keep leading and interior
empty tokens, drop trailing empty ones; an empty input gives one empty token.
"""

import re

NON_WORD_RE = re.compile(r"[^A-Za-z0-9_]+")


def jvm_split(text: str, pattern: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def space_split(text: str) -> list[str]:
    return jvm_split(text, " ")


def nonword_split(text: str) -> list[str]:
    return jvm_split(text, r"[^A-Za-z0-9_]+")
