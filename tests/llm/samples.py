"""Made-up prose for the tests."""

import random

WORDS = ["the", "of", "and", "river", "stone", "cloud", "garden", "window", "silver", "market", "thunder", "candle", "orchard",
         "lantern", "harbor", "meadow", "copper", "winter", "bridge", "forest"]


def prose(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words))
