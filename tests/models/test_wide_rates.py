import re

from cellmood.models.category_rates import CategoryRates
from cellmood.models.vectors import FeatureSpace


def test_wide_vector_encoding_stays_below_jit_method_size_limit(spark, capsys):
    space = FeatureSpace(
        [f"x{i}" for i in range(278)], {f"x{i}": 3 for i in range(2, 14)}
    )
    vectors = spark.newSession().range(6)
    vectors = vectors.selectExpr(
        "id AS sk_id", "1 AS label", "array_repeat(id % 3D, 278) features"
    )
    encoded_df = CategoryRates.fit(vectors, space, 1).for_scoring(vectors, "inputs")
    assert encoded_df.head().inputs == [0] * 2 + [2.5 / 3] * 12 + [0] * 264
    encoded_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
