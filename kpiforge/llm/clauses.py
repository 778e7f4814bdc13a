"""Weighted finite-state transducers that read a clause as a sequence of word classes.

Each machine rewrites what the one before it wrote: the first marks insults and threats that a negation
just before them takes back, the second those that are only reported, the last one relates them to the
person they are aimed at. Word order matters: "idiot he said" is reported, "that idiot said nothing of it" is
not; "I will hurt you" is a threat, "you hurt" is none. Where a clause can be read in several ways, the path with
the largest total weight counts.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

#: Words of each class, for English, German, French and Spanish. Objects can stand before their verb.
CLASSES = {
    "target": "you your you're u he she they him her them du ihr sie er tu toi il elle tú usted ustedes él ella ellos",
    "object": "dich dir euch te vous",
    "threat": "kill hurt destroy burn shoot beat die töten schlagen umbringen tuer frapper mourir matar golpear morir",
    "negation": "not no never isn't aren't don't nicht kein keine nie pas jamais ni nunca jamás",
    "report": "said says say called calls wrote writes quoted claimed sagte schrieb nannte dit écrit appelé dijo "
              "escribió llamó",
}
CLASS_OF = {word: name for name, words in CLASSES.items() for word in words.split()}

#: Kinds of clauses with an insult, and of those with a threat at somebody alone.
KINDS = ("plain", "targeted", "negated", "reported", "threat", "threat alone", "negated threat", "reported threat")

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs(state, read)`` lists where a word class leads: the next state, what is written, and a weight."""

    starts: tuple[Hashable, ...]
    arcs: Callable[[Hashable, str], Sequence[Arc]]
    ends: Callable[[Hashable], bool]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that hands what ``first`` writes to ``second``. Weights add up."""
    def arcs(state: tuple, read: str) -> list[Arc]:
        return [((one, two), written, w + v) for one, between, w in first.arcs(state[0], read)
                for two, written, v in second.arcs(state[1], between)]

    return Transducer(tuple(product(first.starts, second.starts)), arcs,
                      lambda state: first.ends(state[0]) and second.ends(state[1]))


def _negation(reach: int, read: str) -> list[Arc]:
    """The state is the number of words that a negation still reaches."""
    if read == "negation":
        return [(2, read, 0.0)]
    taken_back = reach and read in ("insult", "threat")
    return [(max(reach - 1, 0), f"negated {read}" if taken_back else read, 0.0)]


def _report(state: str, read: str) -> list[Arc]:
    """Speech follows its verb, or comes before a verb that ends the clause but for one word. The latter is
    expected from the start, and such a path ends well only if the verb comes."""
    if read == "report":
        return {"own words": [("speech", read, 0.0)], "speech": [("speech", read, 0.0)],
                "expected": [("expected", read, 0.0), ("verb", read, 1.0)]}.get(state, [])
    if state == "after verb":
        return []
    written = f"reported {read}" if state != "own words" and read in ("insult", "threat") else read
    return [("after verb" if state == "verb" else state, written, 0.0)]


_SURE = {"negated": 1, "reported": 2}


def _aim(state: tuple[int, int, int, bool], read: str) -> list[Arc]:
    """The state holds how sure an insult and a threat are, the person named, and whether the threat is at them."""
    insult, threat, person, aimed = state
    how, _, what = read.rpartition(" ")
    if what == "insult":
        insult = max(insult, _SURE.get(how, 3))
    elif what == "threat":
        threat, aimed = max(threat, _SURE.get(how, 3)), aimed or person == 2
    elif what in ("target", "object"):
        person, aimed = max(person, 2 if what == "object" else 1), aimed or threat > 0
    return [((insult, threat, person, aimed), read, 0.0)]


NEGATION = Transducer((0,), _negation, lambda _: True)
REPORT = Transducer(("own words", "expected"), _report, lambda state: state != "expected")
AIM = Transducer(((0, 0, 0, False),), _aim, lambda _: True)
GRAMMAR = compose(compose(NEGATION, REPORT), AIM)
#: The machine has few states, so its arcs are listed once each.
_arcs = cache(GRAMMAR.arcs)


def kind_of(state: tuple) -> str | None:
    """Kind of a clause whose best path ends in ``state``; None without an insult or a threat at somebody."""
    insult, threat, person, aimed = state[1]
    if insult:
        return {1: "negated", 2: "reported"}.get(insult, "threat" if threat == 3 and aimed else "targeted" if person else "plain")
    return {1: "negated threat", 2: "reported threat", 3: "threat alone"}[threat] if aimed else None


def read_clause(classes: Iterable[str]) -> str | None:
    """Kind of a clause, given the class of each of its words (``insult``, one of ``CLASSES`` or ``other``)."""
    paths = dict.fromkeys(GRAMMAR.starts, 0.0)
    for read in classes:
        following: dict[Hashable, float] = {}
        for state, weight in paths.items():
            for to, _, more in _arcs(state, read):
                following[to] = max(following.get(to, weight + more), weight + more)
        paths = following
    return kind_of(max(filter(GRAMMAR.ends, paths), key=paths.get))
