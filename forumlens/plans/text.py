"""Dataset jobs over question bodies: language mentions and linked domains."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import languages
from forumlens.operators import text as ops
from forumlens.plans.inputs import CLEANED_POSTS_SQL, answers, questions, vocabulary


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question row with the vocabulary terms its body mentions."""
    return ops.keyword_tags(questions(spark, data_dir), vocabulary(spark, data_dir))


def language_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows mentioning each language term."""
    return ops.language_mentions(questions(spark, data_dir), vocabulary(spark, data_dir))


def language_mentions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mentions per year of question creation."""
    return ops.language_mentions_by_year(questions(spark, data_dir), vocabulary(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question rows mentioning both terms of each pair."""
    return ops.keyword_pairs(questions(spark, data_dir), vocabulary(spark, data_dir))


def user_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asker, question rows mentioning each term."""
    return ops.user_language_profile(questions(spark, data_dir), vocabulary(spark, data_dir))


def language_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty leading answerers for each language, by the scores their answers earned."""
    return languages.language_experts(
        questions(spark, data_dir), answers(spark, data_dir), vocabulary(spark, data_dir)
    )


def language_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions about each language get answered, on the same day, and more than five times."""
    return languages.language_answer_rates(
        questions(spark, data_dir), answers(spark, data_dir), vocabulary(spark, data_dir)
    )


def question_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every question body with its domain."""
    return ops.question_links(questions(spark, data_dir))


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per domain, the empty domain included."""
    return ops.domain_counts(question_links(spark, data_dir))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most linked domains."""
    return ops.top_domains(question_links(spark, data_dir))


def top_domains_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most linked hosts under the lenient link rule."""
    return ops.top_domains_lenient(questions(spark, data_dir))


# Question rows with their mentioned terms, one row per (row, term), as CTEs.
_MENTIONS = f"""
WITH {CLEANED_POSTS_SQL},
numbered AS (SELECT row_number() OVER () AS row_no, * FROM questions),
mentions AS (
  SELECT n.row_no, n.question_id, n.user_id, n.creation_date, t.term, t.term_pos
  FROM numbered n JOIN language_terms t ON contains(n.body, t.term)
)"""

KEYWORD_TAGS_SQL = f"""{_MENTIONS}
SELECT n.question_id,
       coalesce((SELECT list(m.term ORDER BY m.term_pos) FROM mentions m WHERE m.row_no = n.row_no),
                []::VARCHAR[]) AS keywords
FROM numbered n
"""

LANGUAGE_MENTIONS_SQL = f"""{_MENTIONS}
SELECT term AS keyword, count(*) AS post_count FROM mentions GROUP BY term
"""

LANGUAGE_MENTIONS_BY_YEAR_SQL = f"""{_MENTIONS}
SELECT CAST(year(creation_date) AS INTEGER) AS year, term AS keyword, count(*) AS post_count
FROM mentions GROUP BY 1, 2
"""

KEYWORD_PAIRS_SQL = f"""{_MENTIONS}
SELECT a.term AS keyword_a, b.term AS keyword_b, count(*) AS post_count
FROM mentions a JOIN mentions b ON a.row_no = b.row_no AND a.term_pos < b.term_pos
GROUP BY 1, 2
"""

USER_LANGUAGE_PROFILE_SQL = f"""{_MENTIONS}
SELECT user_id, term AS keyword, count(*) AS post_count
FROM mentions WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

LANGUAGE_EXPERTS_SQL = f"""{_MENTIONS},
earned AS (
  SELECT m.term AS keyword, a.user_id, count(*) AS answer_count, CAST(sum(a.score) AS BIGINT) AS total_score
  FROM mentions m JOIN answers a ON m.question_id = a.question_id
  WHERE a.user_id IS NOT NULL GROUP BY 1, 2
)
SELECT keyword, CAST(position AS INTEGER) AS position, user_id, answer_count, total_score FROM (
  SELECT *, row_number() OVER (
    PARTITION BY keyword ORDER BY total_score DESC, answer_count DESC, user_id
  ) AS position FROM earned
) WHERE position <= 20
"""

LANGUAGE_ANSWER_RATES_SQL = f"""{_MENTIONS},
rated AS (
  SELECT term AS keyword,
         (SELECT count(*) FROM answers a WHERE a.question_id = m.question_id) AS answers,
         (SELECT count(*) FROM answers a
          WHERE a.question_id = m.question_id AND a.creation_date = m.creation_date) AS same_day
  FROM mentions m
)
SELECT keyword, count(*) AS question_count, count(*) FILTER (WHERE answers > 0) AS answered_count,
       count(*) FILTER (WHERE answers > 5) AS well_answered_count,
       count(*) FILTER (WHERE same_day > 0) AS same_day_count,
       count(*) FILTER (WHERE answers > 0) / count(*) AS answered_share
FROM rated GROUP BY keyword
"""

_LINKS = f"""
WITH {CLEANED_POSTS_SQL},
extracted AS (
  SELECT question_id, regexp_extract_all(coalesce(body, ''), 'href="([0-9a-zA-Z_.:/]*)"', 1) AS u
  FROM questions
),
links AS (
  SELECT question_id, CAST(position AS INTEGER) AS position, url,
         regexp_extract(url, 'https*://([a-zA-Z0-9.]+)/', 1) AS domain
  FROM (SELECT question_id, unnest(u) AS url, unnest(range(1, len(u) + 1)) AS position FROM extracted)
)"""

QUESTION_LINKS_SQL = f"""{_LINKS}
SELECT question_id, position, url, domain FROM links
"""

DOMAIN_COUNTS_SQL = f"""{_LINKS}
SELECT domain, count(*) AS link_count FROM links GROUP BY domain
"""

TOP_DOMAINS_SQL = f"""{_LINKS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, domain) AS INTEGER) AS position,
       domain, count(*) AS link_count
FROM links WHERE domain <> '' GROUP BY domain
ORDER BY position LIMIT 20
"""

TOP_DOMAINS_LENIENT_SQL = f"""
WITH {CLEANED_POSTS_SQL},
urls AS (SELECT unnest(regexp_extract_all(coalesce(body, ''), 'href="([^"]*)"', 1)) AS url FROM questions),
hosts AS (SELECT lower(regexp_extract(url, '^(?i:https?)://(?:[^/?#]*@)?([^/:?#]*)', 1)) AS domain FROM urls)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, domain) AS INTEGER) AS position,
       domain, count(*) AS link_count
FROM hosts WHERE domain <> '' GROUP BY domain
ORDER BY position LIMIT 20
"""
