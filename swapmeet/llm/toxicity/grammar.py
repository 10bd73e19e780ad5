"""Five weighted finite-state transducers, composed into one that scores clauses.

Each takes a token's role and the pattern emitted by the upstream transducers, and outputs a
possibly updated pattern and a weight. Weights multiply along the cascade. A clause is scored by its
highest-weight pattern, so "you are an idiot" scores higher than "take out the trash", "you are not
an idiot" and "she said you are an idiot", although all four contain an insulting word.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from swapmeet.llm.toxicity.words import ROLES

CLAUSE_END_ROLES = ("pause", "stop")


class Arc(NamedTuple):
    state: Hashable
    pattern: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A deterministic transducer: `step(state, role, pattern)` returns the arc to follow."""

    start: Hashable
    step: Callable[[Hashable, str, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`. Its states are pairs."""

    def step(state: tuple, role: str, pattern: str) -> Arc:
        arc1 = first.step(state[0], role, pattern)
        arc2 = second.step(state[1], role, arc1.pattern)
        return Arc((arc1.state, arc2.state), arc2.pattern, arc1.weight * arc2.weight)

    return Transducer((first.start, second.start), step)


def _remaining_scope(left: int, role: str, is_cue: bool, scope_tokens: int) -> int:
    """Count down a cue's scope, resetting to `scope_tokens` at a cue and to 0 at a clause end."""
    if is_cue:
        return scope_tokens
    return 0 if role in CLAUSE_END_ROLES else max(left - 1, 0)


def _target_transition(left: int, role: str, pattern: str) -> Arc:
    """Mark an insult or harm token as "aimed" if it closely follows a target token."""
    is_targeted = left and role in ("insult", "harm")
    return Arc(
        _remaining_scope(left, role, role == "target", 5),
        "aimed" if is_targeted else pattern,
    )


def _insult_transition(state: tuple[int, bool], role: str, pattern: str) -> Arc:
    """Weight insults: lowest alone, higher after another in the clause, highest near a target."""
    left, seen_insult = state
    is_insult = role == "insult"
    next_state = _remaining_scope(left, role, is_insult, 2), is_insult or (
        seen_insult and role not in CLAUSE_END_ROLES
    )
    if (is_insult and pattern == "aimed") or (role == "target" and left):
        return Arc(next_state, "aimed insult")
    if is_insult:
        return (
            Arc(next_state, "piled insults", 0.5)
            if seen_insult
            else Arc(next_state, "insult", 0.25)
        )
    return Arc(next_state, pattern)


def _threat_transition(state: tuple[int, int], role: str, pattern: str) -> Arc:
    """Match a threat: an intent token followed by a harm token, with a target before or after."""
    intent_scope, harm_scope = state
    is_intended_harm = role == "harm" and intent_scope > 0
    next_state = _remaining_scope(
        intent_scope, role, role == "intent", 3
    ), _remaining_scope(harm_scope, role, is_intended_harm, 3)
    if (is_intended_harm and pattern == "aimed") or (role == "target" and harm_scope):
        return Arc(next_state, "threat", 1.5)
    return Arc(next_state, "" if pattern == "aimed" else pattern)


def _negation_transition(left: int, role: str, pattern: str) -> Arc:
    """Heavily down-weight matches in a negation's scope. A second negation cancels the first."""
    state = (
        (0 if left else 6)
        if role == "negation"
        else _remaining_scope(left, role, False, 0)
    )
    return (
        Arc(state, f"negated {pattern}", 0.05)
        if left and pattern
        else Arc(state, pattern)
    )


def _reported_speech_transition(state: str, role: str, pattern: str) -> Arc:
    """Down-weight matches in quotes or after a reporting verb, until the end of the sentence."""
    if role == "stop":
        state = "ended" if state == "quoted" else "own"
    elif role == "quote":
        state = "own" if state in ("quoted", "ended") else "quoted"
    elif state in ("own", "ended"):
        state = "reported" if role == "report" else "own"
    if pattern and state != "own":
        return Arc(state, f"reported {pattern}", 0.2)
    return Arc(state, pattern)


CASCADE = (
    Transducer(0, _target_transition),
    Transducer((0, False), _insult_transition),
    Transducer((0, 0), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


class Grammar:
    """A transducer cascade compiled into a transition table over its reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        transducer = reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, str, float, bool]]] = []
        self.weights: dict[str, float] = {}
        for state in states:
            row = []
            for role in ROLES:
                arc = transducer.step(state, role, "")
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                if arc.pattern:
                    self.weights[arc.pattern] = arc.weight
                row.append(
                    (
                        state_ids[arc.state],
                        arc.pattern,
                        arc.weight,
                        role in CLAUSE_END_ROLES,
                    )
                )
            self._arcs.append(row)

    def clauses(self, roles: Iterable[int]) -> Iterator[str]:
        """Yield the highest-weight pattern of each clause that has a match."""
        arcs = self._arcs
        state = 0
        best_pattern = ""
        best_weight = 0.0
        for role in roles:
            state, pattern, weight, is_clause_end = arcs[state][role]
            if pattern and weight > best_weight:
                best_pattern, best_weight = pattern, weight
            elif is_clause_end and best_pattern:
                yield best_pattern
                best_pattern, best_weight = "", 0.0
        if best_pattern:
            yield best_pattern
