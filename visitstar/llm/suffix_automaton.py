"""A suffix automaton over words: where in a reference does each stretch of a text occur?"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """All stretches of some passages, in a number of states linear in their words.

    ``place`` gives for each state where one of its stretches ends, counted in words over
    all passages; ``owner`` gives the passage's owner at that place.
    """

    def __init__(self, passages: Iterable[tuple[int, list[bytes]]]):
        self.words: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.place = [-1], [0], [-1]
        self.owner: list[int] = []
        last = 0
        for number, (owner, passage) in enumerate(passages):
            for word in passage:
                last = self._extend(last, self.words.setdefault(word, len(self.words)), owner)
            # a sign that no text holds keeps stretches within one passage
            last = self._extend(last, -1 - number, owner)

    def _extend(self, last: int, sign: int, owner: int) -> int:
        steps, link, length, place = self.steps, self.link, self.length, self.place
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        place.append(len(self.owner))
        link.append(0)
        self.owner.append(owner)
        while last >= 0 and sign not in steps[last]:
            steps[last][sign] = new
            last = link[last]
        if last < 0:
            return new
        old = steps[last][sign]
        if length[old] != length[last] + 1:
            # only the shorter stretches of the old state also end here: they get a state of their own
            twin = len(steps)
            steps.append(dict(steps[old]))
            length.append(length[last] + 1)
            place.append(place[old])
            link.append(link[old])
            link[old] = twin
            while last >= 0 and steps[last].get(sign) == old:
                steps[last][sign] = twin
                last = link[last]
            old = twin
        link[new] = old
        return new

    def matches(self, text: list[bytes], least: int) -> Iterator[tuple[int, int]]:
        """(end, place) wherever the longest known stretch ending in ``text`` has ``least`` words or more."""
        words, steps, link, length = self.words, self.steps, self.link, self.length
        state = known = 0
        for end, word in enumerate(text, 1):
            sign = words.get(word)
            if sign is None:
                state = known = 0
                continue
            step = steps[state].get(sign)
            while step is None and state:
                state = link[state]
                known = length[state]
                step = steps[state].get(sign)
            if step is None:
                known = 0
                continue
            state = step
            known += 1
            if known >= least:
                yield end, self.place[state]
