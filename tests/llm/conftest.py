import random

import pytest


@pytest.fixture(scope="session")
def made_up_texts():
    """Random words with copied passages, near copies, odd white space and empty texts, made up for the tests."""

    def make(seed, n=60, vocabulary=400, longest=300):
        rng = random.Random(seed)
        names = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(vocabulary)]
        texts = [None, "", "   \n\t ", "one", "one", " x y"]
        for _ in range(n):
            own = [rng.choice(names) for _ in range(rng.randint(1, longest))]
            for _ in range(rng.choice([0, 0, 1, 3]) if len(texts) > 8 else 0):
                other = (rng.choice(texts[6:]) or "").split(" ")
                a = rng.randrange(len(other))
                at = rng.randrange(len(own))
                own[at:at] = other[a : a + rng.randint(1, 150)]
            if rng.random() < 0.1:
                own = own[:5] * 40
            texts.append(rng.choice([" ", " ", " ", "\n"]).join(own))
        texts += rng.sample(texts[6:], 5)
        return texts

    return make
