"""Cutting a written word into nouns, a particle or a verb with a lexicon."""

from __future__ import annotations

NOUN, STRANGE = 0, 1  # what the text read so far ends with: a known piece or unknown characters


class WordCutter:
    """Finds the cheapest way through a word: known nouns cost least, an unknown stretch costs
    for being there and for its length, and a particle or verb ending may only come last."""

    def __init__(self, entries: list[tuple[str, str, str]], noun_tags, particle_tag: str, verb_tag: str, verb_end: str, particles=(), endings=()):
        self.noun_tag, self.particle_tag, self.verb_tag, self.verb_end = noun_tags[0], particle_tag, verb_tag, verb_end
        self.nouns = {surface: (stem or surface, pos) for surface, stem, pos in entries if pos in noun_tags}
        self.particles = {surface for surface, _, pos in entries if pos == particle_tag} | set(particles)
        verbs = [(surface, stem[:-len(verb_end)]) for surface, stem, pos in entries if pos == verb_tag and stem and stem.endswith(verb_end)]
        self.roots = {root for _, root in verbs if root}
        # What known verbs end with, others may end with too.
        self.endings = {surface[len(root):] for surface, root in verbs if root and surface.startswith(root)} - {""} | set(endings)
        longest = lambda words: max(map(len, words), default=0)
        self.noun_length, self.root_length = longest(self.nouns), longest(self.roots)
        self.end_length = max(longest(self.particles), longest(self.endings))
        self.known: dict[str, list[tuple[str, str]]] = {}

    def remembered(self, word: str) -> list[tuple[str, str]]:
        """The pieces of ``word``, worked out once as long as there is room."""
        if word not in self.known:
            if len(self.known) >= 200_000:
                self.known.clear()
            self.known[word] = self.cut(word)
        return self.known[word]

    def cut(self, word: str) -> list[tuple[str, str]]:
        """The pieces of ``word`` as (text, part of speech)."""
        size = len(word)
        # For each place and state: the cost so far, the place and state before, the piece.
        best = [[None, None] for _ in range(size + 1)]
        best[0][NOUN] = (0.0, 0, NOUN, None)
        for at in range(size):
            left = size - at
            for state, so_far in enumerate(best[at]):
                if so_far is None:
                    continue

                def reach(end: int, kind: int, cost: float, piece: tuple[str, str] | None) -> None:
                    if best[end][kind] is None or so_far[0] + cost < best[end][kind][0]:
                        best[end][kind] = (so_far[0] + cost, at, state, piece)

                reach(at + 1, STRANGE, 0.5 if state == STRANGE else 2.0, None)
                for end in range(at + 1, min(size, at + self.noun_length) + 1):
                    if word[at:end] in self.nouns:
                        reach(end, NOUN, 1.0, self.nouns[word[at:end]])
                if left <= self.root_length + self.end_length:
                    for end in range(at + 1, min(size, at + self.root_length + 1)):
                        if word[at:end] in self.roots and word[end:] in self.endings:
                            reach(size, NOUN, 1.0, (word[at:end] + self.verb_end, self.verb_tag))
                if at and left <= self.end_length:
                    if word[at:] in self.particles:
                        reach(size, NOUN, 0.2 / left, (word[at:], self.particle_tag))
                    if state == STRANGE and left > 1 and word[at:] in self.endings:
                        reach(size, NOUN, 0.1 / left, (self.verb_end, self.verb_tag))
        at, state = size, min((NOUN, STRANGE), key=lambda s: best[size][s][0] if best[size][s] else float("inf"))
        pieces: list[tuple[str, str]] = []
        strange_end = verb = None
        while at:
            _, before, state_before, piece = best[at][state]
            if piece is None:
                strange_end = strange_end or at
            elif piece == (self.verb_end, self.verb_tag):
                verb, strange_end = piece, before
            else:
                pieces.append(piece)
            if strange_end and (before == 0 or state_before != STRANGE):
                text = word[before:strange_end]
                pieces.append((text + self.verb_end, self.verb_tag) if verb else (text, self.noun_tag))
                strange_end = verb = None
            at, state = before, state_before
        return pieces[::-1]
