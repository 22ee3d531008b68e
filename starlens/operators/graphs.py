"""Graph analytics over customers and movies, as iterative DataFrame jobs.

* ``customer_identity_clusters``: customers linked by a shared email or an
  identical name and place form connected components.  Labels propagate
  through the shared keys (customer -> key -> customer) until no label
  changes; each round is two aggregations, so a key shared by a third of all
  customers is reduced map-side rather than expanded into pairs.
* ``movie_corental_rank``: the stationary random-walk score (PageRank with
  damping 0.85) of the movie graph weighted by shared customers.  The edge
  weights ``w(a, b)`` are never materialized: pushing scores through a
  customer's basket and back gives the same sums in time linear in the
  (customer, movie) incidences, where listing movie pairs would be quadratic
  in basket size.

Each round's state is written to the session's checkpoint folder, which cuts
the lineage and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import col, nfc, strip_space, tidy_key
from starlens.model import Star, as_star
from starlens.operators.ordering import rank_desc
from starlens.session import written

log = logging.getLogger("starlens.jobs")

DAMPING = 0.85


def _norm(c: str) -> F.Column:
    return F.lower(strip_space(nfc(col(c))))


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) links: the email key, and the name-and-place key when all four parts exist."""
    parts = ["first_name", "last_name", "city", "state"]
    complete = F.lit(True)
    for p in parts:
        complete = complete & F.col(p).isNotNull()
    name_key = F.when(complete, F.concat_ws("\u001f", *[_norm(p) for p in parts]))
    email = tidy_key("email")
    keyed = customers.select(
        "customer_id",
        F.array(
            F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
            F.when(name_key.isNotNull(), F.concat(F.lit("n:"), name_key)),
        ).alias("keys"),
    )
    return keyed.select("customer_id", F.explode("keys").alias("key")).filter(F.col("key").isNotNull()).distinct()


def connected_labels(nodes: DataFrame, links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest node id of each node's component, where nodes sharing a key are linked.

    Each round every key offers the smallest label among its nodes, every node
    takes the smallest offer, and then jumps to its label's label (pointer
    jumping), so long chains of links collapse in about log(diameter) rounds.
    Labels are always ids inside the node's component, so the fixed point is
    the component's smallest id.

    Both sides of every join grow with the nodes, so they are merged rather than
    broadcast: a few megabytes of compressed ids are many once the driver holds them.
    """
    links = written(links)
    labels = written(nodes.select("customer_id", F.col("customer_id").alias("label")))
    for round_no in range(1, max_rounds + 1):
        key_min = links.join(labels.hint("merge"), "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = links.join(key_min.hint("merge"), "key").groupBy("customer_id").agg(F.min("key_label").alias("offer"))
        stepped = labels.join(offered.hint("merge"), "customer_id", "left").select(
            "customer_id", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        of_label = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("label_of_label"))
        updated = written(
            stepped.join(of_label.hint("merge"), "label", "left").select(
                "customer_id",
                F.least("label", F.coalesce("label_of_label", "label")).alias("label"),
                "before",
            )
        )
        moved = updated.filter(F.col("label") < F.col("before")).count()
        labels = updated.drop("before")
        log.info("identity clusters: round %d moved %d labels", round_no, moved)
        if moved == 0:
            return labels
    raise RuntimeError(f"labels still moving after {max_rounds} rounds")


def customer_identity_clusters(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per customer: the cluster (smallest linked customer_id) and the cluster's size."""
    star = as_star(src, root)
    customers = star.unique_customers()
    labels = connected_labels(customers.select("customer_id"), identity_keys(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")


def movie_corental_rank(
    src: "Star | SparkSession", root: str | None = None, *, tolerance: float = 1e-7, max_rounds: int = 300
) -> DataFrame:
    """Per movie: its stationary random-walk score on the shared-customer graph and its rank.

    Power iteration stops when no score moves by more than ``tolerance``
    (relative); with damping 0.85 the remaining error is then below
    ``tolerance * 0.85 / 0.15`` relative.
    """
    star = as_star(src, root)
    baskets = written(
        star.rentals.filter(F.col("customer_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("customer_id", "movie_id")
        .distinct()
    )
    basket_size = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"))
    # W(u): total edge weight of movie u; m(u): its number of customers.
    movies = written(
        baskets.join(basket_size, "customer_id")
        .groupBy("movie_id")
        .agg(F.sum(F.col("size") - 1).alias("weight"), F.count(F.lit(1)).alias("audience"))
    )
    n = movies.count()
    if not n:
        return movies.select("movie_id", F.lit(0.0).alias("score"), F.lit(0).alias("score_rank"))
    # Start near the answer: on a symmetric weighted graph the walk without
    # restarts settles in proportion to weighted degree.
    total_weight = movies.agg(F.sum("weight")).scalar()
    start = F.lit((1 - DAMPING) / n) + F.lit(DAMPING) * F.coalesce(F.col("weight") / total_weight, F.lit(1.0 / n))
    scores = written(movies.select("movie_id", start.alias("score")))
    for round_no in range(1, max_rounds + 1):
        state = scores.join(movies, "movie_id").withColumn(
            "push", F.when(F.col("weight") > 0, F.col("score") / F.col("weight")).otherwise(F.lit(0.0))
        )
        dangling = state.agg(F.coalesce(F.sum(F.when(F.col("weight") == 0, F.col("score"))), F.lit(0.0)).alias("d"))
        per_customer = baskets.join(state.select("movie_id", "push"), "movie_id").groupBy("customer_id").agg(
            F.sum("push").alias("basket_push")
        )
        received = baskets.join(per_customer, "customer_id").groupBy("movie_id").agg(
            F.sum("basket_push").alias("through_baskets")
        )
        updated = (
            state.join(received, "movie_id", "left")
            .withColumn("d", dangling.scalar())
            .select(
                "movie_id",
                "score",
                (
                    F.lit((1 - DAMPING) / n)
                    + DAMPING
                    * (
                        F.coalesce("through_baskets", F.lit(0.0))
                        - F.col("audience") * F.col("push")
                        + F.col("d") / F.lit(float(n))
                    )
                ).alias("new_score"),
            )
        )
        # Each round refers to the previous scores several times, so the lineage is cut every round.
        updated = written(updated)
        change = updated.agg(F.max(F.abs(F.col("new_score") - F.col("score")) / F.col("score"))).collect()[0][0]
        scores = updated.select("movie_id", F.col("new_score").alias("score"))
        if change is None or change < tolerance:
            log.info("co-rental rank converged after %d rounds", round_no)
            break
    else:
        raise RuntimeError(f"co-rental rank did not converge in {max_rounds} rounds")
    # Scores are positive; a bucket holds those within about four percent of each other.
    ranked = rank_desc(scores, "score", "score_rank", F.floor(F.log2("score") * 16))
    return ranked.select("movie_id", "score", "score_rank")
