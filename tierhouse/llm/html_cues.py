"""Detect an element's semantic cue from its tag and attributes, and rank the cue's reliability."""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import IntEnum


class CueSource(IntEnum):
    """Where a cue was found. Ids are often made from a heading, such as ``related-work``."""

    TAG_OR_CLASS = 0
    PART_OF_CLASS = 1
    ID = 2
    PART_OF_ID = 3
    BESIDE_CONTENT_CLASS = 4


class Cue(IntEnum):
    """Page region implied by an element's tag, class, ID or role. Higher values take precedence."""

    NONE = 0
    OTHER = 1
    CONTENT = 2
    DETAILS = 3
    HEADER = 4
    FOOTER = 5
    FORM = 6
    SIDEBAR = 7
    MENU = 8
    NOTICE = 9
    ADVERT = 10
    COMMENTS = 11


# Keywords commonly used in markup to name each page region.
_CUE_WORDS = {
    Cue.CONTENT: "article articlebody body content entry main post prose story text",
    Cue.DETAILS: "author bio byline date meta posted tags timestamp",
    Cue.HEADER: "brand branding hdr head header logo masthead topbar",
    Cue.FOOTER: "colophon contentinfo copyright foot footer ftr imprint legal",
    Cue.FORM: "contact form login newsletter search signup subscribe subscription",
    Cue.SIDEBAR: "aside complementary popular rail recommended related side sidebar teaser "
    "trending widget widgets",
    Cue.MENU: "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination "
    "share sharing skip social toolbar",
    Cue.NOTICE: "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup privacy",
    Cue.ADVERT: "ad ads adsbygoogle adv advert advertisement advertising adverts banner promo "
    "promoted promotion sponsor sponsored",
    Cue.COMMENTS: "cmt comment comments discussion feedback reactions replies reply respond "
    "responses thread",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}

# Layout and position words that do not affect the meaning of a name.
_LAYOUT_WORDS = {
    *"area bar block bottom box col column container inner item left list page panel primary right "
    "section site slot sub top unit user wrap wrapper".split()
}
# A name that starts with a topic prefix or contains a state word does not identify a page region.
_TOPIC_PREFIXES = {"category", "tag", "topic"}
_STATE_WORDS = {*"closed disabled enabled has no open with without".split()}

_KNOWN_WORD = "|".join(sorted({*_CUE_BY_WORD, *_LAYOUT_WORDS}))
_COMPOUND_WORD = re.compile(f"({_KNOWN_WORD})({_KNOWN_WORD})")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def detect_cue(tag: str, attributes: Mapping[str, str]) -> tuple[Cue, CueSource]:
    """Return an element's highest-priority cue and the most reliable source of that cue."""
    classes = " ".join(
        attributes.get(key, "") for key in ("class", "role", "itemprop")
    ).split()
    class_cues = [
        _parse_name_cue(name, CueSource.TAG_OR_CLASS, CueSource.PART_OF_CLASS)
        for name in classes
    ]
    id_cues = [
        _parse_name_cue(name, CueSource.ID, CueSource.PART_OF_ID)
        for name in attributes.get("id", "").split()
    ]
    tag_cue = _CUE_BY_WORD.get(tag, Cue.NONE), CueSource.TAG_OR_CLASS
    cue, source = max(
        [tag_cue, *class_cues, *id_cues], key=lambda pair: (pair[0], -pair[1])
    )
    if cue > Cue.CONTENT and (Cue.CONTENT, CueSource.TAG_OR_CLASS) in class_cues:
        return cue, CueSource.BESIDE_CONTENT_CLASS
    return cue, source


def _parse_name_cue(
    name: str, full_source: CueSource, partial_source: CueSource
) -> tuple[Cue, CueSource]:
    """Return a name's cue and source, using ``full_source`` if all its words are recognised."""
    words = [
        word
        for part in _NAME_PART.findall(name)
        for word in _split_compound_word(part.lower())
    ]
    if not (_TOPIC_PREFIXES.isdisjoint(words[:1]) and _STATE_WORDS.isdisjoint(words)):
        return Cue.OTHER, partial_source
    cue = max(
        (_CUE_BY_WORD[word] for word in words if word in _CUE_BY_WORD),
        default=Cue.OTHER,
    )
    return cue, (
        full_source
        if all(word in _CUE_BY_WORD or word in _LAYOUT_WORDS for word in words)
        else partial_source
    )


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound of two known words, such as ``cookiebar``. Leave other words intact."""
    match = word not in _CUE_BY_WORD and _COMPOUND_WORD.fullmatch(word)
    return match.groups() if match else (word,)
