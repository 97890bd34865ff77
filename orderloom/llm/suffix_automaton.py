"""A word-level suffix automaton over a reference shard that tracks the first document containing each phrase."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Per state: transitions, suffix link, length of the longest phrase, and id of the first document containing it.
# Stored as plain lists so that the automaton can be broadcast directly.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]

# Appended to every passage. Words are never empty, so a match cannot cross a passage boundary.
_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Index (document id, text) passages in time and space linear in the word count (Blumer et al., 1985)."""
    transitions: list[dict[bytes, int]] = [{}]
    link, length, first_doc = [-1], [0], [0]
    last = 0
    for doc_id, text in sorted(passages):
        for word in (*text.split(), _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_doc.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if length[next_state] == length[state] + 1:
                link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            link.append(link[next_state])
            length.append(length[state] + 1)
            first_doc.append(first_doc[next_state])
            link[next_state] = link[last] = clone
            while state >= 0 and transitions[state].get(word) == next_state:
                transitions[state][word] = clone
                state = link[state]
    return transitions, link, length, first_doc


def matching_statistics(
    automaton: Automaton, words: Sequence[bytes], doc_id: int
) -> Iterator[int]:
    """Yield the length of the longest phrase ending at each word that occurs in a document before ``doc_id``."""
    transitions, link, length, first_doc = automaton
    state = match_length = 0
    for word in words:
        while True:
            next_state = transitions[state].get(word)
            if next_state is not None and first_doc[next_state] < doc_id:
                state, match_length = next_state, match_length + 1
                break
            if state == 0:
                break
            state = link[state]
            match_length = length[state]
        yield match_length


def maximal_matches(
    automaton: Automaton, text: bytes, doc_id: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal word ranges of at least ``min_words`` words that occur in an earlier document."""
    prev_length = 0
    for end, match_length in enumerate(
        (*matching_statistics(automaton, text.split(), doc_id), 0)
    ):
        if match_length <= prev_length and prev_length >= min_words:
            yield end - prev_length, end
        prev_length = match_length
