"""Column names and schemas for article data."""

URL = "url"
SHARES = "shares"
LABEL = "nl_shares"

# Numeric measures, in the column order used by tables and CSV files.
MEASURES = tuple("""
    timedelta title_words body_words unique_word_rate non_stop_word_rate non_stop_unique_rate
    num_links num_self_links num_images num_videos avg_word_length num_keywords
    channel_lifestyle channel_culture channel_business channel_social channel_tech channel_world
    kw_min_min kw_max_min kw_avg_min kw_min_max kw_max_max kw_avg_max
    kw_min_avg kw_max_avg kw_avg_avg
    ref_min_shares ref_max_shares ref_avg_shares
    day_mon day_tue day_wed day_thu day_fri day_sat day_sun is_weekend
    topic_0 topic_1 topic_2 topic_3 topic_4
    body_subjectivity body_polarity pos_word_rate neg_word_rate pos_tone_ratio neg_tone_ratio
    avg_pos_polarity min_pos_polarity max_pos_polarity
    avg_neg_polarity min_neg_polarity max_neg_polarity
    title_subjectivity title_polarity abs_title_subjectivity abs_title_polarity
    """.split())

# Measures excluded from the features: the article's age at measurement time, which is unknown at
# publication, and three keyword measures that use -1 as a sentinel for "unknown".
UNUSED_MEASURES = ("timedelta", "kw_min_min", "kw_avg_min", "kw_min_avg")

FEATURES = tuple(name for name in MEASURES if name not in UNUSED_MEASURES)
NUMERIC_COLUMNS = (*MEASURES, SHARES)


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)


ARTICLE_SCHEMA = (
    "article_id bigint, site_id bigint, published_at timestamp, loaded_at timestamp, "
    f"url string, {double_columns_ddl(*MEASURES)}, shares bigint"
)
DELIVERY_SCHEMA = (
    "delivery_id bigint, article_id bigint, site_id bigint, published_at timestamp, "
    f"edited_at timestamp, arrived_at timestamp, url string, {double_columns_ddl(*MEASURES)}"
)
READING_SCHEMA = "reading_id bigint, article_id bigint, read_at timestamp, arrived_at timestamp, shares bigint"
