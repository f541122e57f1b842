import pandas as pd
import pytest

from tests.support.compare import plain_rows


@pytest.fixture(scope="session")
def facts(chain) -> pd.DataFrame:
    """Return the analysis window's facts from the reference SQL, with model features added."""
    facts_df = plain_rows(chain, "window_facts")
    return facts_df.assign(
        intercept=1.0, store_age_old=(facts_df.store_age == "old").astype(float)
    )
