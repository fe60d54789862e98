"""Properties of the jobs and of their physical plans."""

from __future__ import annotations

import os

from conftest import data_root
from linkhoard.operators import listing
from linkhoard.plans import browse, tagviews
from linkhoard.sources.tables import Collection


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_are_disjoint_and_cover_the_listing(spark):
    root = data_root("sf0.001")
    c = Collection.read(spark, root)
    whole = [r.id for r in browse.browse_all_pages(spark, root, limit=50)
             .orderBy("page", "position").collect()]
    pages = []
    for p in range(len(whole) // 50 + 2):
        pages += [r.id for r in listing.visible_page(c.bookmarks, c.tags, p, 50)
                  .orderBy("position").collect()]
    assert pages == whole and len(set(pages)) == len(pages)


def test_page_reads_narrow_columns_and_pushes_ids(spark):
    root = data_root("sf0.01")
    plan = _plan(browse.newest_visible_page(spark, root))
    assert "In(id" in plan and "In(bookmark_id" in plan


def test_tag_names_json_is_one_sorted_array(spark, scratch_dir):
    root = data_root("sf0.01")
    names = tagviews.tag_names_json(spark, root, out_dir=scratch_dir)
    written = tagviews.read_json_array(f"{scratch_dir}/tag_names")
    assert written == sorted([r.tag_name for r in names.collect()],
                             key=lambda s: s.encode("utf-8"))


def test_deep_pages_use_the_distributed_rank(spark, monkeypatch):
    """Past the top-k bound a page comes from the full ranking; the rows are the same."""
    root = data_root("sf0.001")
    c = Collection.read(spark, root)
    shallow = [r.id for r in listing.visible_page(c.bookmarks, c.tags, 3, 40)
               .orderBy("position").collect()]
    monkeypatch.setattr(listing, "TOPK_MAX", 10)
    deep = [r.id for r in listing.visible_page(c.bookmarks, c.tags, 3, 40)
            .orderBy("position").collect()]
    assert deep == shallow and len(deep) == 40
