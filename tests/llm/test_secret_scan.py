"""Secret scanning tests. All credentials in this module are fake."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from roadsignal.llm import arrays
from roadsignal.llm.crf import INSIDE, OUTSIDE, Crf
from roadsignal.llm.secret_features import extract_token_features
from tests.llm.corpus import edge_case_rows, table

HEX = "0123456789abcdef" * 2
PATTERN_MATCH_SAMPLES = [
    f'é🙂 TOKEN" = "{HEX}" and Api_Key:abc.de apikey=short',
    "secret=token=abcdefg passwd :  'a-b_c+d/e=' password\t=abcdefgh paſſword=abcdefgh toKen=abcdefg",
    f"secret: AKIA{'Q7' * 8} AKIA{'Q' * 15} xAKIAAKIA{'Z' * 12}y",
    f"{HEX[:23]} {HEX[:24]} g{HEX}G token=token :abcdefgh",
]


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = arrays.lengths_to_offsets(rng.integers(0, 6, 6))
    scores = rng.normal([seed % 5, 0, 0], 2, (offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE, INSIDE] = -1e4
    best_tags = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for positions in (
        np.arange(start, end) for start, end in pairwise(offsets) if start < end
    ):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                scores[positions, path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
                for path in paths
            ]
        )
        best_tags += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)

    model = Crf(np.zeros((1, 3)), transitions)
    assert (
        model.viterbi(scores, offsets).tolist()
        == model.best_tags(scores, offsets).tolist()
        == best_tags
    )
    for actual, expected in zip(
        model.expectations(scores, offsets), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_features_do_not_leak_between_texts():
    texts = ["password =", "", "abc123", "-x.", " ", "é:", "token"]
    per_text_features = [
        extract_token_features(*arrays.flatten_binary_column(pa.array([text]))).features
        for text in texts
    ]
    assert (
        extract_token_features(*arrays.flatten_binary_column(pa.array(texts))).features
        == np.concatenate(per_text_features, axis=1)
    ).all()
