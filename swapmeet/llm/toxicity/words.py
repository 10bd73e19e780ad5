"""Tokenizes text into words and punctuation, and tags each token with its grammar role."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)*|[.!?\n,;:\"“”„«»]")

# A lexicon entry ending in this wildcard is a stem: it matches any longer word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 11)

# The English words and punctuation in the untrained lexicon, grouped by role.
SEED_WORDS = {
    "insult": """
        asshole assholes bastard bastards bitch bitches clown clowns coward cowards cretin cretins
        degenerate disgusting dumb dumbass fool fools freak idiot idiotic idiots imbecile imbeciles
        jerk loser losers moron moronic morons parasite pathetic scum scumbag stupid trash ugly
        useless vermin worthless
    """,
    "harm": "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle torture",
    "intent": "deserve deserves go going gonna hope i'll should want we'll will you'll",
    "target": "he's her him she's them they're u ur you you're your yourself yourselves",
    "negation": "ain't aren't can't didn't doesn't don't isn't never nobody not won't wouldn't",
    "report": "alleged called calling calls claimed claims quoted reported said says told wrote",
    "quote": '" “ ” „ « »',
    "pause": ", ; : although because but however",
    "stop": ". ! ?",
}
ROLES = ("word", *SEED_WORDS)
SEED_LEXICON = {
    word: role for role, words in SEED_WORDS.items() for word in words.split()
}
SEED_LEXICON["\n"] = "stop"


def normalized(text: str) -> str:
    return text.lower().replace("’", "'")


def entries_for(word: str) -> Iterator[str]:
    """Yield the lexicon entries that would match `word`: the word itself, then its stems."""
    yield word
    for length in STEM_LENGTHS:
        if length >= len(word):
            return
        yield word[:length] + STEM_WILDCARD


class RoleTagger:
    """Tags normalized tokens with their roles, as indices into `ROLES`."""

    def __init__(self, lexicon: Mapping[str, str]):
        self._roles = {entry: ROLES.index(role) for entry, role in lexicon.items()}
        stems = [entry for entry in lexicon if entry.endswith(STEM_WILDCARD)]
        self._heads = {stem[: STEM_LENGTHS[0]] for stem in stems}

    def roles(self, tokens: list[str]) -> list[int]:
        get_role = self._roles.get
        prefixes = self._heads
        prefix_length = STEM_LENGTHS[0]
        return [
            get_role(token)
            or (self._by_stem(token) if token[:prefix_length] in prefixes else 0)
            for token in tokens
        ]

    def _by_stem(self, word: str) -> int:
        return next(filter(None, map(self._roles.get, entries_for(word))), 0)
