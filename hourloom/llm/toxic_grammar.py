"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon converts a clause to tags. The insult and threat transducers each mark one attack per path, and the target,
negation and reported-speech transducers reweight that attack by its context. All are composed into one transducer.
Weights are multiplied along a path and summed across paths, so a clause's weight is the sum of its attack weights.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cache, cached_property, reduce

import regex

Tag = IntEnum(
    "Tag",
    "OTHER ABUSE VIOLENCE INTENT PERSON NEGATOR REPORTER QUOTE COMMA CONTRAST INSULT THREAT",
)
ATTACK_TAGS = (Tag.INSULT, Tag.THREAT)

# English words for each tag. Abusive terms in other languages are learned from labels.
ENGLISH_WORDS = {
    Tag.ABUSE: """
        asshole assholes bastard bastards bitch bitches brainless clown clowns coward cretin degenerate dimwit
        disgusting dumb dumbass filth fool fools halfwit idiot idiotic idiots imbecile jackass jerk loser losers
        lowlife moron moronic morons pathetic prick repulsive scum scumbag slut stupid trash vermin whore worthless
    """,
    Tag.VIOLENCE: "beat burn choke destroy hang harm hurt kill murder punch shoot slap stab strangle torture",
    Tag.INTENT: "going gonna i'll shall wanna want we'll will",
    Tag.PERSON: "he he's her him she she's them they they're u you you're your yourself yourselves",
    Tag.NEGATOR: "ain't aren't cannot can't didn't doesn't don't isn't never nobody nor not wasn't won't wouldn't",
    Tag.REPORTER: "alleged called calls claimed claims quoted reported said says shouted testified tweeted wrote",
    Tag.CONTRAST: "but",
}

QUOTATION_MARKS = '"“”„«»'
WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
CLAUSE_END_PATTERN = r"[.!?;]+"

# The scope, in tokens, of a person reference or negator, and the multipliers applied to an attack's weight.
SCOPE_TOKENS = 3
THREAT_WEIGHT = 0.2
INTENT_FACTOR = 10.0
TARGET_FACTOR = 2.5
NEGATED_FACTOR = 0.05
REPORTED_FACTOR = 0.1

_PUNCTUATION_TAGS = {",": Tag.COMMA} | dict.fromkeys(QUOTATION_MARKS, Tag.QUOTE)
_TOKEN_REGEX = regex.compile(f"{WORD_PATTERN}|[{''.join(_PUNCTUATION_TAGS)}]")

State = Hashable
Arcs = Iterable[tuple[State, Tag, float]]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. `arcs` yields (next state, output tag, weight); `final` returns a state's final weight."""

    start: State
    arcs: Callable[[State, Tag], Arcs]
    final: Callable[[State], float] = lambda _: 1.0

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer that accepts the paths of either operand."""
        transducers = (self, other)

        def branches(state: State) -> list[tuple[int, State]]:
            return [state] if state else [(0, self.start), (1, other.start)]

        def arcs(state: State, tag: Tag) -> Arcs:
            for branch, substate in branches(state):
                for next_state, output, weight in transducers[branch].arcs(
                    substate, tag
                ):
                    yield (branch, next_state), output, weight

        return Transducer(
            None,
            arcs,
            lambda state: sum(
                transducers[i].final(substate) for i, substate in branches(state)
            ),
        )

    def compose(self, other: Transducer) -> Transducer:
        """Feed this transducer's output to `other`. Arcs for each state pair are built lazily and cached."""

        @cache
        def arcs(state: State, tag: Tag) -> Arcs:
            return [
                ((left_state, right_state), output, left_weight * right_weight)
                for left_state, intermediate_tag, left_weight in self.arcs(
                    state[0], tag
                )
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate_tag
                )
            ]

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def weigh(self, tags: Iterable[Tag]) -> float:
        """Sum the weights of all paths that accept `tags`, in linear time using the forward algorithm."""
        state_weights = {self.start: 1.0}
        for tag in tags:
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, forward_weight in previous_weights.items():
                for next_state, _, weight in self.arcs(state, tag):
                    state_weights[next_state] += forward_weight * weight
        return sum(
            weight * self.final(state) for state, weight in state_weights.items()
        )


def _insult_arcs(marked: bool, tag: Tag) -> Arcs:
    """Mark one abusive word per path as an insult."""
    yield marked, tag, 1.0
    if tag == Tag.ABUSE and not marked:
        yield True, Tag.INSULT, 1.0


def _threat_arcs(state: str, tag: Tag) -> Arcs:
    """Mark one violent verb per path as a threat, upweighting it if it follows an intent word."""
    yield "intent" if (state, tag) == ("plain", Tag.INTENT) else state, tag, 1.0
    if tag == Tag.VIOLENCE and state != "marked":
        yield "marked", Tag.THREAT, THREAT_WEIGHT * (
            INTENT_FACTOR if state == "intent" else 1.0
        )


def _target_arcs(state: tuple[Tag | None, int], tag: Tag) -> Arcs:
    """Upweight an attack near a person reference. A threat is accepted only if a person reference follows it."""
    pending_tag, remaining_scope = state
    if (pending_tag in ATTACK_TAGS and tag == Tag.PERSON) or (pending_tag, tag) == (
        Tag.PERSON,
        Tag.INSULT,
    ):
        yield (None, 0), tag, TARGET_FACTOR
    elif tag in ATTACK_TAGS or tag == Tag.PERSON:
        yield (tag, SCOPE_TOKENS), tag, 1.0
    elif remaining_scope:
        yield (pending_tag, remaining_scope - 1), tag, 1.0
    elif pending_tag != Tag.THREAT:
        yield (None, 0), tag, 1.0


def _negation_arcs(reach: int, tag: Tag) -> Arcs:
    """Downweight an attack within a negator's scope. A comma, contrast word or second negator ends the scope."""
    if tag == Tag.NEGATOR:
        yield 0 if reach else SCOPE_TOKENS + 1, tag, 1.0
    elif tag in (Tag.COMMA, Tag.CONTRAST):
        yield 0, tag, 1.0
    else:
        yield max(reach - 1, 0), tag, (
            NEGATED_FACTOR if reach and tag in ATTACK_TAGS else 1.0
        )


def _reported_speech_arcs(state: tuple[bool, bool], tag: Tag) -> Arcs:
    """Downweight an attack inside quotation marks, or between a reporting verb and the next contrast word."""
    reported, quoted = state
    weight = REPORTED_FACTOR if tag in ATTACK_TAGS and (reported or quoted) else 1.0
    yield (
        tag == Tag.REPORTER or (reported and tag != Tag.CONTRAST),
        quoted != (tag == Tag.QUOTE),
    ), tag, weight


@cache
def clause_grammar() -> Transducer:
    """Compose the union of the insult and threat transducers with target, negation and reported speech."""
    attack = Transducer(False, _insult_arcs, float).union(
        Transducer("plain", _threat_arcs, lambda state: state == "marked")
    )
    target = Transducer((None, 0), _target_arcs, lambda state: state[0] != Tag.THREAT)
    negation = Transducer(0, _negation_arcs)
    reported_speech = Transducer((False, False), _reported_speech_arcs)
    return reduce(Transducer.compose, [attack, target, negation, reported_speech])


def pair_quotes(tags: Iterable[Tag], marks_ahead: int) -> Iterator[Tag]:
    """Reopen a quotation that began in an earlier clause, and drop any unmatched quotation mark.

    `marks_ahead` counts the paired quotation marks from the start of the clause to the end of its line.
    """
    if marks_ahead % 2:
        yield Tag.QUOTE
    for tag in tags:
        if tag != Tag.QUOTE:
            yield tag
        elif marks_ahead:
            marks_ahead -= 1
            yield tag


@dataclass(frozen=True)
class Lexicon:
    """The `words` for each tag and the `stems` of abusive words. A stem ending in a space matches a whole word."""

    words: Mapping[Tag, str] = field(default_factory=ENGLISH_WORDS.copy)
    stems: Sequence[str] = ()

    @cached_property
    def _tags(self) -> dict[str, Tag]:
        return _PUNCTUATION_TAGS | {
            word: tag
            for tag, tag_words in self.words.items()
            for word in tag_words.split()
        }

    def trigger_pattern(self) -> str:
        """Return a prefilter regex that matches every lower-cased clause containing an attack."""
        attack_words = [
            word for word, tag in self._tags.items() if tag in (Tag.ABUSE, Tag.VIOLENCE)
        ]
        return (
            "(?:^|[^a-z])(?:"
            + "|".join(re.escape(word.strip()) for word in [*attack_words, *self.stems])
            + ")"
        )

    def tag(self, clause: str) -> Iterator[Tag]:
        """Tokenize a lower-cased clause and yield each token's tag."""
        stems = tuple(self.stems)
        for token in _TOKEN_REGEX.findall(clause.replace("’", "'")):
            yield self._tags.get(token) or (
                Tag.ABUSE if f"{token} ".startswith(stems) else Tag.OTHER
            )
