import pytest

from tablelab.plans import films
from tests.oracle import assert_same_bag, duck

NAMES = ["film_score_summary", "score_share_above", "top_films_by_score", "most_active_members",
         "top_rated_members", "strong_collaborations", "best_collaborators", "collaborating_members",
         "incident_pairs", "frequent_member_credits", "credit_scores", "cooccurring_pairs",
         "flag_above_mean", "least_popular_film", "discover_films", "film_measures_cast",
         "scale_linear", "scale_sqrt", "scale_log", "delimited_roundtrip", "build_postings",
         "count_matching", "search_near", "search_ranked", "film_scatter_charts"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    query = getattr(films, name)
    sql = getattr(films, name.upper() + "_SQL")
    assert_same_bag(query(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("name", ["top_rated_members", "strong_collaborations", "search_near",
                                  "film_measures_cast", "delimited_roundtrip", "search_ranked",
                                  "film_scatter_charts"])
def test_odd_tables(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.exists(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    query = getattr(films, name)
    sql = getattr(films, name.upper() + "_SQL")
    assert_same_bag(query(spark, odd), duck(sql, odd))
