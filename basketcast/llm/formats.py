"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples form a prefix tree whose nodes count the strings that pass and end there.  Going from
the root outwards, a node is merged into an accepted state when the two are statistically compatible;
otherwise it becomes a state of its own.  Compatible states have ending and branching frequencies that
agree within Hoeffding's bound at level ``alpha``, as have all states that follow them, and about as many
signs still to come.  The last condition keeps what few examples with many different signs can't show
otherwise: that strings of a format have a certain length, and where in them a fixed part stands.
"""

from __future__ import annotations

import math
import statistics
from collections import Counter, deque
from dataclasses import dataclass, field

ALPHABET = 65  # letters, digits and the signs of the base-64 alphabets
ALPHA = 0.05
# Deviations by which the mean number of signs to come may differ.
LENGTH_DEVIATIONS = 3.0
SCORE_DEVIATIONS = 3.0
IMPOSSIBLE = float("-inf")


@dataclass
class State:
    passed: int = 0
    ended: int = 0
    to_come: int = 0
    to_come_squared: int = 0
    next: dict[str, "State"] = field(default_factory=dict)
    seen: dict[str, int] = field(default_factory=dict)

    def length_spread(self) -> float:
        """Sum of squared differences from the mean number of signs to come."""
        return max(0.0, self.to_come_squared - self.to_come**2 / self.passed)


def _same_length(a: State, b: State) -> bool:
    gap = abs(a.to_come / a.passed - b.to_come / b.passed)
    variance = (a.length_spread() + b.length_spread()) / (a.passed + b.passed)
    return gap <= LENGTH_DEVIATIONS * math.sqrt(variance * (1 / a.passed + 1 / b.passed)) + 1e-6


def _compatible(a: State, b: State, alpha: float) -> bool:
    """Whether ``b`` (a tree node) may be the same state as ``a``, with everything below them."""
    if not _same_length(a, b):
        return False
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (a.passed**-0.5 + b.passed**-0.5)
        if abs(a.ended / a.passed - b.ended / b.passed) > bound:
            return False
        for sign in a.seen.keys() | b.seen.keys():
            if abs(a.seen.get(sign, 0) / a.passed - b.seen.get(sign, 0) / b.passed) > bound:
                return False
            if sign in a.next and sign in b.next:
                todo.append((a.next[sign], b.next[sign]))
    return True


def _fold(a: State, b: State) -> list[tuple[State, str]]:
    """Add the tree below ``b`` to ``a``; returns where parts of it now hang as they were."""
    todo, hung = [(a, b)], []
    while todo:
        a, b = todo.pop()
        a.passed += b.passed
        a.ended += b.ended
        a.to_come += b.to_come
        a.to_come_squared += b.to_come_squared
        for sign, n in b.seen.items():
            a.seen[sign] = a.seen.get(sign, 0) + n
            if sign in a.next:
                todo.append((a.next[sign], b.next[sign]))
            else:
                a.next[sign] = b.next[sign]
                hung.append((a, sign))
    return hung


@dataclass(frozen=True)
class Automaton:
    """Per state: the log-probability and the target of each sign, of a sign never read there, and of ending.

    A sign that none of the examples has at a state leads where most strings go from there.
    """

    steps: tuple[dict[str, tuple[float, int]], ...]
    unseen: tuple[tuple[float, int] | None, ...]
    endings: tuple[float, ...]

    def score(self, text: str) -> float:
        """Mean log-likelihood per sign and ending; ``IMPOSSIBLE`` if no example went on or ended where the text does."""
        at, total = 0, 0.0
        for sign in text:
            step = self.steps[at].get(sign, self.unseen[at])
            if step is None:
                return IMPOSSIBLE
            total, at = total + step[0], step[1]
        return (total + self.endings[at]) / (len(text) + 1)


def infer(examples: list[str], alpha: float = ALPHA) -> Automaton:
    root = State()
    for text in examples:
        node = root
        for left, sign in zip(range(len(text), -1, -1), [*text, ""]):
            node.passed += 1
            node.to_come += left
            node.to_come_squared += left * left
            if sign:
                node.seen[sign] = node.seen.get(sign, 0) + 1
                node = node.next.setdefault(sign, State())
        node.ended += 1
    accepted, border = [root], deque((root, s) for s in sorted(root.next))
    known = {id(root)}
    while border:
        source, sign = border.popleft()
        node = source.next[sign]
        if id(node) in known:
            continue
        for state in accepted:
            if _compatible(state, node, alpha):
                source.next[sign] = state
                border.extend((s, x) for s, x in _fold(state, node) if id(s) in known)
                break
        else:
            accepted.append(node)
            known.add(id(node))
            border.extend((node, s) for s in sorted(node.next))
    number = {id(s): i for i, s in enumerate(accepted)}

    # The more different signs follow a state, the more it leans on how common signs are in the format as a whole.
    counts = Counter()
    for state in accepted:
        counts.update(state.seen)
    total = counts.total() + 0.1 * ALPHABET

    def chance(state: State, sign: str) -> float:
        share = (counts[sign] + 0.1) / total
        kinds = len(state.seen)
        return math.log((state.seen.get(sign, 0) + kinds * share) / (state.passed + kinds))

    def steps(state: State) -> tuple[dict[str, tuple[float, int]], tuple[float, int] | None]:
        if not state.seen:
            return {}, None
        usual = state.next[max(sorted(state.seen), key=state.seen.__getitem__)]
        return {x: (chance(state, x), number[id(state.next.get(x, usual))]) for x in counts}, (chance(state, ""), number[id(usual)])

    known_steps, unseen = zip(*map(steps, accepted))
    endings = tuple(math.log(s.ended / s.passed) if s.ended else IMPOSSIBLE for s in accepted)
    return Automaton(known_steps, unseen, endings)


def learn(examples: list[str]) -> tuple[Automaton, float]:
    """An automaton of all examples, and the least score of strings that count as of its format.

    Every fifth example is scored by an automaton of the others, as strings that it has learned score higher than new
    ones; the least score lies ``SCORE_DEVIATIONS`` below the mean of those scores.
    """
    others = infer([x for i, x in enumerate(examples) if i % 5])
    scores = [s for s in map(others.score, examples[::5]) if s > IMPOSSIBLE]
    return infer(examples), statistics.fmean(scores) - SCORE_DEVIATIONS * statistics.pstdev(scores) if scores else 0.0
