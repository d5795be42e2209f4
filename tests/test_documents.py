import html
import itertools
import re

import pytest
from pyspark.sql import functions as F
from lumen.plans import lines, pages
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_word_count_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(lines.word_count_job(spark, d), d, lines.WORD_COUNT_JOB_SQL)


def test_page_fields_against_regex(spark, data_dir):
    got = {r.page_id: (r.title, r.heading) for r in pages.page_fields(spark, data_dir).collect()}
    for pid, h in duck(data_dir).sql("SELECT page_id, html FROM pages").fetchall():
        def grab(tag):
            m = re.search(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", h)
            return None if m is None else re.sub(r"\s+", " ", html.unescape(re.sub(r"<[^>]*>", " ", m.group(1)))).strip()
        assert got[pid] == (grab("title"), grab("h1"))


def test_page_links_against_regex(spark, data_dir):
    got = {}
    for r in pages.page_links(spark, data_dir).orderBy("page_id", "seq").collect():
        got.setdefault(r.page_id, []).append(r.href)
    for key, page in duck(data_dir).sql("SELECT page_id, html FROM pages").fetchall():
        visible = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "", page)
        assert got.get(key, []) == [html.unescape(h) for h in re.findall(r"""(?i)<a\s[^>]*?href=["']([^"']*)""", visible)]


def test_page_jobs_run(spark, data_dir):
    assert pages.page_list_items(spark, data_dir).where(F.col("url").isNull()).count() == 0
    assert pages.page_clean_text(spark, data_dir).where(F.col("text").contains("<")).count() == 0
