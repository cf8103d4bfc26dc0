"""Minimal finite-state acceptors for word lists, and composition with a one-edit transducer."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from os.path import commonprefix

EPSILON = ""
# Transducer states. Immediately after a deletion, the state is the deleted character instead.
TO_DELETE = "to delete"
TO_REPLACE = "to replace"
EDITED = "edited"


class Acceptor:
    """A minimal acyclic automaton with one initial state per added word list.

    A state is registered once all its words are known, and only if no equivalent state exists
    (Daciuk, Mihov, Watson and Watson, "Incremental Construction of Minimal Acyclic Finite-State
    Automata", 2000).
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.is_final: list[bool] = []
        self._register: dict[tuple, int] = {}

    def add(self, words: Iterable[str]) -> int:
        """Add a word list and return the initial state that accepts exactly those words."""
        # One entry per prefix of the previous word: its is-final flag, then its completed arcs.
        path: list[list] = [[False]]
        prev_word = ""

        def register_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(path.pop())
                path[-1].append((prev_word[len(path) - 1], state))

        for word in sorted(words):
            register_suffix(len(commonprefix([prev_word, word])))
            path += ([False] for _ in range(len(word) + 1 - len(path)))
            path[-1][0], prev_word = True, word
        register_suffix(0)
        return self._state(path[0])

    def _state(self, signature: list) -> int:
        state = self._register.setdefault(tuple(signature), len(self.arcs))
        if state == len(self.arcs):
            self.is_final.append(signature[0])
            self.arcs.append(dict(signature[1:]))
        return state


def one_edit_arcs(
    state: str, inputs: Collection[str], outputs: Collection[str]
) -> list[tuple[str, ...]]:
    """Return the arcs from `state` that read one of `inputs` and write one of `outputs` or epsilon.

    Each arc is an (input, output, target state) tuple. Words at edit distance 1 are linked by
    exactly one path, because the transducer deletes but never inserts, only substitutes a higher
    character, and only deletes the last character in a run of equal characters.
    """
    if state not in (TO_DELETE, TO_REPLACE):
        return [(x, x, EDITED) for x in inputs if x in outputs and x != state]
    identity_arcs = [(x, x, state) for x in inputs if x in outputs]
    if state == TO_DELETE:
        return identity_arcs + [(x, EPSILON, x) for x in inputs]
    return identity_arcs + [(x, y, EDITED) for x in inputs for y in outputs if x < y]


def iter_composed_pairs(
    acceptor: Acceptor, initial_states: Iterable[tuple[int, str, int]], ends_word: bool
) -> Iterator[tuple[str, str]]:
    """Yield the pairs accepted by acceptor ∘ `one_edit_arcs` ∘ acceptor from `initial_states`.

    The composition is lazy, so only reachable states are expanded. If `ends_word` is false, the
    last character cannot be deleted, since its run may continue past the accepted text.
    """
    arcs, is_final = acceptor.arcs, acceptor.is_final
    stack = [(*state, "", "") for state in initial_states]
    while stack:
        left, edit_state, right, input_text, output_text = stack.pop()
        if (
            is_final[left]
            and is_final[right]
            and edit_state not in (TO_DELETE, TO_REPLACE)
        ):
            if ends_word or edit_state == EDITED:
                yield input_text, output_text
        left_arcs, right_arcs = arcs[left], arcs[right]
        for x, y, target in one_edit_arcs(edit_state, left_arcs, right_arcs):
            stack.append(
                (
                    left_arcs[x],
                    target,
                    right_arcs[y] if y else right,
                    input_text + x,
                    output_text + y,
                )
            )


def find_one_edit_pairs(
    acceptor: Acceptor, texts: Collection[str], length: int, ends_word: bool = True
) -> Iterator[tuple[str, str]]:
    """Find pairs at edit distance 1 in which at least one string has `length` characters.

    All `texts` are expected to have `length` or ``length + 1`` characters.
    """
    short_root = acceptor.add(text for text in texts if len(text) == length)
    long_root = acceptor.add(text for text in texts if len(text) > length)
    initial_states = [
        (short_root, TO_REPLACE, short_root),
        (long_root, TO_DELETE, short_root),
    ]
    return iter_composed_pairs(acceptor, initial_states, ends_word)
