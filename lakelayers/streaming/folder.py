"""Refresh every product in a definitions folder and report the status of each."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lakelayers.errors import DefinitionError, LakeError, ProductNotFoundError
from lakelayers.lake import Lake
from lakelayers.plans.batch import backfill
from lakelayers.plans.definitions import DEFINITION_SUFFIX, Definitions
from lakelayers.plans.product import Product
from lakelayers.session import run_concurrently
from lakelayers.streaming.refresh import refresh

log = logging.getLogger(__name__)


class ProductResult(NamedTuple):
    """The outcome of refreshing a product.

    `status` is "ok", "not_found", "invalid" (definition error) or "failed" (runtime error).
    `product` is set on success; otherwise `problem` holds the error message.
    """

    file_name: str
    status: str
    product: Product | None = None
    problem: str | None = None


def refresh_folder(
    definitions: Definitions,
    get_lake: Callable[[Product], Lake],
    parallel_products: int = 1,
) -> list[ProductResult]:
    """Refresh each file's product through to gold. A failed product does not stop the others.

    Products that read each other's tables must run sequentially, in which case they run in file
    name order.
    """

    def refresh_product(file_name: str) -> ProductResult:
        try:
            product = definitions.product(file_name.removesuffix(DEFINITION_SUFFIX))
            if product.gold is None:
                raise DefinitionError(f"{product.name} declares no measure")
            refresh_func = backfill if product.source.snapshot else refresh
            refresh_func(product, get_lake(product))
        except (LakeError, PySparkException, Py4JJavaError) as error:
            log.warning("%s: %s", file_name, error)
            return ProductResult(file_name, _classify_error(error), problem=str(error))
        return ProductResult(file_name, "ok", product)

    return run_concurrently(
        refresh_product, sorted(definitions.files), parallel_products
    )


def _classify_error(error: Exception) -> str:
    if isinstance(error, ProductNotFoundError):
        return "not_found"
    return "invalid" if isinstance(error, DefinitionError) else "failed"
