"""How spans that the tagger adds are kept apart from others, also in texts full of addresses."""

from __future__ import annotations

from seqscore.llm.privacy import personal_spans


class Repeating:
    """Stands in for a tagger: finds every word with a sign in it, some twice, some first cut short."""

    def find(self, texts):
        found = []
        for text in texts:
            spans, at = [], 0
            for i, word in enumerate(text.split(" ")):
                if "@" in word or "." in word:
                    kind = "email" if "@" in word else "ip"
                    spans += [(kind, at, at + len(word) - 1)] * (i % 3 == 0) + [(kind, at, at + len(word))] * (1 + i % 2)
                at += len(word) + 1
            found.append(spans)
        return found


def test_added_spans_neither_repeat_nor_overlap_in_long_texts():
    # Made-up addresses; the patterns miss those without a dot after the sign.
    text = " ".join(f"user{i}@host" if i % 2 else f"10.0.{i % 200}.7" for i in range(100_000))
    [(base, added), (none, nothing)] = personal_spans([text, None], Repeating())
    assert len(base) == len(added) == 50_000 and (none, nothing) == ([], [])
    every = sorted((a, b) for _, a, b in base + added)
    assert all(end <= start for (_, end), (start, _) in zip(every, every[1:]))
