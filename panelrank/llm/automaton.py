"""A generalised suffix automaton (Blumer et al., 1987) that recognises every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state groups substrings with the same end positions and links to their longest suffix in another state."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self._prefixes: dict[int, list[tuple[int, int]]] = {}
        self._wholes: dict[int, list[int]] = {}
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self._prefixes.setdefault(state, []).append((sequence_index, end))
            self._wholes.setdefault(state, []).append(sequence_index)
        self._children: dict[int, list[int]] = {}
        for state, parent in enumerate(self.link):
            self._children.setdefault(parent, []).append(state)

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest substring match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        states, lengths, state, length = [], [], ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, ROOT)
            length = length + 1 if state != ROOT else 0
            states.append(state)
            lengths.append(length)
        return states, lengths

    def places(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the sequence index and exclusive end position of every occurrence of a state's substrings."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self._prefixes.get(state, ())
            stack += self._children.get(state, ())

    def whole_sequences(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the index of each sequence that occurs in full as a suffix of the match."""
        while state != ROOT:
            if self.longest[state] <= match_length:
                yield from self._wholes.get(state, ())
            state = self.link[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._successor(last_state, token)
        new_state = self._add_state(self.longest[last_state] + 1, ROOT, {})
        state = last_state
        while state != -1 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state != -1:
            self.link[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state != -1 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
