"""Fair ratings against a direct solution of the same equations."""

import numpy as np
import pytest

from handloom.operators.ratings import fair_ratings
from handloom.sources.tables import bundle_from, load_tables


def solved(reviews, weight):
    """The mean and the exact effect of each product, with all equations in one matrix."""
    used = [r for r in reviews if None not in r]
    products, users = (sorted({r[i] for r in used}) for i in (0, 1))
    mean = sum(r[2] for r in used) / len(used)
    rows = np.zeros((len(used), len(products) + len(users)))
    for i, (p, u, _) in enumerate(used):
        rows[i, products.index(p)] = rows[i, len(products) + users.index(u)] = 1
    effects = np.linalg.solve(rows.T @ rows + weight * np.eye(rows.shape[1]),
                              rows.T @ (np.array([r[2] for r in used]) - mean))
    return mean, dict(zip(products, effects, strict=False))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_reviews(spark, data_dir, folder):
    t = load_tables(spark, f"{data_dir}/{folder}")
    reviews = [tuple(r) for r in t.reviews.select("p_id", "u_id", "rating").collect()]
    mean, effects = solved(reviews, 5)
    found = fair_ratings(t, 5).collect()
    assert len(found) == t.products.count()
    for r in found:
        assert r["fair_rating"] == pytest.approx(mean + effects.get(r["p_id"], 0), abs=1e-8)
        assert r["review_count"] == sum(x[0] == r["p_id"] and None not in x for x in reviews)


def test_odd_reviews(spark):
    # Repeated reviews, a deleted product (9), missing values and a product without reviews (3).
    reviews = [(1, 1, 5), (1, 1, 5), (1, 2, 1), (2, 2, 1), (9, 1, 4), (None, 1, 5), (2, None, 5), (2, 1, None)]
    products = spark.createDataFrame([(1,), (2,), (3,)], "p_id long")
    bundle = lambda rows: bundle_from(spark, {
        "products": products, "reviews": spark.createDataFrame(rows, "p_id long, u_id long, rating int")})
    mean, effects = solved(reviews, 0.01)
    found = {r["p_id"]: r for r in fair_ratings(bundle(reviews), 0.01).collect()}
    assert [found[p]["review_count"] for p in (1, 2, 3)] == [3, 1, 0]
    assert found[3]["fair_rating"] == mean
    assert all(found[p]["fair_rating"] == pytest.approx(mean + effects[p], abs=1e-8) for p in (1, 2))
    assert {tuple(r) for r in fair_ratings(bundle([]), 5).collect()} == {(p, 0, None) for p in (1, 2, 3)}
    with pytest.raises(ValueError):
        fair_ratings(bundle([]), 0)
