"""Results do not depend on row order or on how the input is partitioned."""

import pytest

from lotpulse.operators import markups as mk
from lotpulse.operators.dealers import enrich_listings, refresh_dealers
from lotpulse.operators.listings import normalize_listings
from lotpulse.plans import base
from tests.helpers import data_dir, spark_rows


@pytest.mark.parametrize("parts", [1, 7])
def test_reports_ignore_partitioning(spark, parts):
    root = data_dir("odd")
    landed = base.landed_listings(spark, root)
    shuffled = landed.repartition(parts).sortWithinPartitions("vin", ascending=False)
    dealers = refresh_dealers(base.dealer_documents(spark, root).repartition(parts), base.dealer_directory(spark, root))
    listings = normalize_listings(shuffled)
    assert spark_rows(listings) == spark_rows(normalize_listings(landed))
    sample = mk.recent_sample(mk.priced_named(listings))
    assert spark_rows(sample.select(mk.NAME, "rank", "markup")) == spark_rows(
        mk.recent_sample(mk.priced_named(normalize_listings(landed))).select(mk.NAME, "rank", "markup"))
    assert spark_rows(enrich_listings(listings, dealers)) == spark_rows(base.enriched(spark, root))
