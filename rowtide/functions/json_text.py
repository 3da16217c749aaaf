"""Edits of JSON text that leave all other text as it was written."""

from __future__ import annotations

from json.decoder import JSONDecoder, scanstring

# Numbers stay text: their size and digits do not matter here.
_DECODER = JSONDecoder(parse_int=str, parse_float=str)
_SPACE = " \t\n\r"


def _after_space(text: str, at: int) -> int:
    while text[at] in _SPACE:
        at += 1
    return at


def without_member(text: str, field: str) -> str:
    """The text of a JSON object without its top-level members named ``field``.

    ``text`` must be valid JSON.  Nothing is written anew, so number forms,
    escapes and white space of the other members stay.
    """
    first = at = _after_space(text, 0) + 1
    if text[_after_space(text, at)] == "}":
        return text
    kept = []
    while True:
        start = at
        name, at = scanstring(text, _after_space(text, at) + 1, True)
        at = _after_space(text, at) + 1  # past the colon
        _, at = _DECODER.raw_decode(text, _after_space(text, at))
        at = _after_space(text, at)
        if name != field:
            kept.append(text[start:at])
        if text[at] == "}":
            return text[:first] + ",".join(kept) + text[at:]
        at += 1
