"""Builders for the small synthetic run files used in tests."""

from __future__ import annotations

import json
import os
from pathlib import Path

from tests.support import at


def entry(
    product_id: int,
    price: float | None = 100,
    seller: int = 0,
    followers: int = 0,
    **details: object,
) -> dict:
    """Build the run file entry for a successfully fetched product."""
    seller_fields = (
        {
            "seller_info_enriched": {
                "id": seller,
                "name": "Shop",
                "total_follower": followers,
            }
        }
        if seller
        else {}
    )
    product = {
        "id": product_id,
        "name": f"Product {product_id}",
        "price": price,
        **seller_fields,
        **details,
    }
    return {
        "product_id": str(product_id),
        "success": True,
        "category_id": 1,
        "details": product,
    }


def write_run(
    folder: Path,
    started: str,
    *entries: object,
    arrived: str | None = None,
    tag: str = "",
) -> Path:
    """Write a run file named after its start time, and set its mtime to ``arrived`` (default: ``started``)."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"parallel_crawl_results_{at(started):%Y%m%d_%H%M%S}{tag}.json"
    document = {"start_time": at(started).isoformat(), "all_products": entries}
    path.write_text(
        json.dumps(document, ensure_ascii=False, indent=2), encoding="utf-8"
    )
    os.utime(path, (at(arrived or started).timestamp(),) * 2)
    return path
