"""Test that refined eigenvectors reach double precision and that whitening matches NumPy."""

import math

import numpy as np
import pytest

from estatehub.llm import jobs
from estatehub.llm.corpus import SCHEMAS
from estatehub.llm.eigen import refined_eigh
from estatehub.llm.whitening import Whitening
from tests.llm.support import with_clashing_columns
from tests.support import collect_dicts, frame, read_input, values

SPECTRA = {
    "apart": np.linspace(1, 50, 64),
    "graded": np.logspace(-14, 3, 40),
    "closer than single precision": np.append(1 + 1e-9 * np.arange(8), [2, 3, 4]),
    "clusters within clusters": np.array(
        [1, 1 + 1e-12, 1 + 1e-7, 1 + 1e-7 + 1e-13, 5, 9]
    ),
    "one long cluster": 1 + 1e-6 * np.arange(200),
    "repeated and zero": np.array([0.0, 0, 0, 2, 2, 2, 7]),
    "beyond the range of a float": np.array([1e200, 2e200, 3e200]),
    "all equal": np.ones(5),
    "all zero": np.zeros(3),
}


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(5))
def test_eigenvectors_reach_double_precision(name, seed):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=[len(spectrum)] * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors = refined_eigh((matrix + matrix.T) / 2)
    assert abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= 1e-13 * spectrum.max()
    assert (
        abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * spectrum.max()
    )
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-13


def test_whitening_matches_numpy_with_duplicate_and_invalid_rows(spark, data_dir):
    valid_rows = [
        (r["vec_id"], r["embedding"])
        for r in read_input(data_dir / "sf0.001", "embeddings")
    ]
    valid_rows += [(-n, valid_rows[0][1]) for n in range(1, 250)] + [
        valid_rows[1],
        (None, valid_rows[2][1]),
    ]
    tail = valid_rows[0][1][1:]
    invalid_rows = [
        (9000, None),
        *((9001, [bad, *tail]) for bad in (None, math.nan, math.inf, 1e30)),
    ]
    df = with_clashing_columns(
        frame(spark, SCHEMAS["embeddings"], *invalid_rows, *valid_rows)
    )
    actual = collect_dicts(jobs.compute_whitened_components(df.repartition(5)))

    points = {
        key: np.floor(256 * np.array(vector)).astype(int) for key, vector in valid_rows
    }
    unique_points = np.unique(list(points.values()), axis=0)
    variances, axes = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    assert len(actual) == 4 * len(valid_rows)
    for row in actual:
        x = points[row["vec_id"]]
        variance = variances[-row["component"]]
        axis = axes[:, -row["component"]]
        whitened = (
            (x - unique_points.mean(axis=0))
            @ axis
            / variance**0.5
            * np.sign(max(axis, key=abs))
        )
        assert row["n"] == len(unique_points)
        assert (
            row["deviation"]
            == ((len(unique_points) * x - unique_points.sum(axis=0)) ** 2).sum()
        )
        assert row["whitened"] == pytest.approx(whitened, abs=1e-11)
        assert row["explained"] == pytest.approx(variance / variances.sum(), rel=1e-12)
        assert row["identity_error"] < 1e-12


def test_fit_keeps_precision_with_large_mean_and_small_eigengap(spark):
    noise = np.random.default_rng(3).normal(size=(300, 6))
    white_noise = np.linalg.qr(noise - noise.mean(axis=0)).Q * 300**0.5
    axes = np.linalg.qr(noise[:6]).Q
    points = white_noise * np.sqrt([4 + 1e-7, 4, 3, 2, 1, 1]) @ axes.T + 1e4
    df = frame(spark, "v array<double>", *points.tolist()).repartition(4)
    model = Whitening.fit(df, "v")
    assert abs(model.axes.T @ axes).diagonal()[:4] == pytest.approx(1, abs=1e-9)
    assert model.identity_error(df, "v") < 1e-10


def test_handles_zero_variance_and_mismatched_dimensions(spark):
    rows = [(1, [0.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, 2.0, 3.0]), (4, [])]
    result_df = jobs.compute_whitened_components(
        frame(spark, SCHEMAS["embeddings"], *rows)
    )
    assert values(result_df.filter("vec_id IN (2, 3)")) == [
        (2, 1, 2, 512**2, 1.0, 1.0, 0.0),
        (2, 2, 2, 512**2, 0.0, 0.0, 0.0),
        (3, 1, 2, None, None, 1.0, 0.0),
        (3, 2, 2, None, None, 0.0, 0.0),
    ]


def test_deviation_is_exact_within_long_range_and_null_on_overflow(spark):
    rows = [(1, [-(2.0**40), 0.0]), (2, [2.0**40, 0.0]), (3, [1 / 256, 2.0**22])]
    result_df = jobs.compute_whitened_components(
        frame(spark, SCHEMAS["embeddings"], *rows), components=1
    )
    assert values(result_df, "vec_id", "deviation") == [
        (1, None),
        (2, None),
        (3, 2**62 + 4),
    ]
