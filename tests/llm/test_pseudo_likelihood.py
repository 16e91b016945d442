import random

import numpy as np

from optiledger.llm.pseudo_likelihood import CODES, START_SQUARES, WindowNetwork, score_texts

NOUNS, VERBS = ["cat", "dog", "bird", "fish", "horse"], ["sees", "hears", "likes", "follows"]


def sentence(r):
    return " ".join(f"the {r.choice(NOUNS)} {r.choice(VERBS)} a {r.choice(NOUNS)} ." for _ in range(12))


def test_word_order_raises_held_out_scores(documents):
    r = random.Random(5)
    rows = [(i, sentence(r), "s") for i in range(1500)]
    for i in range(100):
        words = sentence(r).split()
        rows.append((10_000 + i, " ".join(words), "s"))
        rows.append((20_000 + i, " ".join(r.sample(words, len(words))), "s"))
    rows += [(None, None, None), (5, "", "s"), (6, "word " * 100_000, "s")]
    got = {r.doc_id: r for r in score_texts(documents(rows, ", n_tokens int")).collect()}
    better = sum(got[10_000 + i].log_likelihood > got[20_000 + i].log_likelihood for i in range(100))
    assert better >= 98
    assert (got[None].n_tokens, got[None].log_likelihood, got[None].mean_log_likelihood) == (0, 0.0, None)
    assert got[6].n_tokens == 100_000 and np.isfinite(got[6].log_likelihood)
    assert score_texts(documents([])).count() == 0


def test_probabilities_sum_to_one_and_training_helps():
    r = np.random.default_rng(1)
    wanted = r.integers(0, CODES, 60_000)
    context = np.stack([wanted, r.integers(0, CODES, 60_000), r.integers(0, CODES, 60_000), (wanted + 1) % CODES], 1)
    network = WindowNetwork.untrained(np.bincount(wanted, minlength=CODES))
    before = network.log_probability(context, wanted).mean()
    assert abs(before + np.log(CODES)) < 0.05
    squares = np.full(len(network.parameters), START_SQUARES, np.float32)
    for _ in range(5):
        network.train(context, wanted, squares)
    assert network.log_probability(context, wanted).mean() > before + 1
    everything = network.log_probability(np.repeat(context[:3], CODES, 0), np.tile(np.arange(CODES), 3))
    assert np.allclose(np.exp(everything.reshape(3, CODES)).sum(1), 1, atol=1e-4)


def test_gradient_equals_small_differences():
    r = np.random.default_rng(2)
    network = WindowNetwork.untrained(np.ones(CODES))
    network.parameters += r.normal(0, 0.1, len(network.parameters)).astype(np.float32)
    context, wanted = r.integers(0, CODES + 1, (300, 4)), r.integers(0, CODES, 300)
    trained = WindowNetwork(network.parameters.copy())
    huge = np.full(len(network.parameters), 1e12, np.float32)
    trained.train(context, wanted, huge, rate=1e3)
    gradient = (trained.parameters - network.parameters).astype(np.float64) * 1e3
    for _ in range(5):
        step = r.normal(0, 1, len(network.parameters)) * 2e-3
        up, down = (WindowNetwork(network.parameters + sign * step).log_probability(context, wanted).sum(dtype=float)
                    for sign in (1, -1))
        assert abs((up - down) / 2 - gradient @ step) < 0.05 * np.linalg.norm(gradient) * 2e-3 + 0.01


def test_order_matters_among_thousands_of_equally_frequent_words(documents):
    """Made-up sentences take a word of each of three lists in turn; no word is frequent."""
    r = random.Random(3)

    def text():
        return [f"{kind}{r.randrange(1000)}" for _ in range(100) for kind in "xyz"]

    rows = [(i, " ".join(text()), "s") for i in range(2000)]
    for i in range(50):
        words = text()
        rows.append((10_000 + i, " ".join(words), "s"))
        rows.append((20_000 + i, " ".join(r.sample(words, len(words))), "s"))
    got = {r.doc_id: r.log_likelihood for r in score_texts(documents(rows)).where("doc_id >= 10000").collect()}
    assert sum(got[10_000 + i] > got[20_000 + i] for i in range(50)) >= 48


def test_neighbours_change_the_score_of_rare_words(documents):
    names = [f"w{i}" for i in range(20_000)]
    rows = [(i, " ".join(names[i * 100:(i + 1) * 100]), "s") for i in range(200)]
    rows += [(10_000 + i, f"{names[i]} {names[-1 - i]} {names[i + 500]}", "s") for i in range(2000)]
    got = [r.log_likelihood for r in score_texts(documents(rows)).where("doc_id >= 10000").collect()]
    assert len({round(x, 3) for x in got}) > 1000
