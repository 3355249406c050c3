"""Graph analysis of the co-star network of lead actors.

``leads`` has one row per actor ``id`` and ``movie_id``. A film normally has five leads, but this is not
guaranteed: many records sharing one movie id can make its cast arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.candidates import generate_candidate_pairs
from cinetally.operators.credits import DEFAULT_RULES, RankingRules, with_budgets
from cinetally.operators.graph import connected_components, compute_shortest_distances
from cinetally.operators.skew import skew_join
from cinetally.store.scratch import materialize

LINKS_PER_SHARD = 100_000
ITERATIONS_PER_PLAN = 5


def find_co_star_pairs(
    leads: DataFrame, budgets: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs of leads who share at least two films, with those films' mean plausible budget."""
    shared_films = _find_repeat_pair_candidates(_with_cast_sizes(leads))
    return (
        with_budgets(shared_films, budgets.filter(rules.has_plausible_budget()))
        .groupBy("id_a", "id_b")
        .agg(F.count("*").alias("movie_count"), F.avg("budget").alias("avg_budget"))
        .filter(F.col("movie_count") >= 2)
    )


def find_actor_components(leads: DataFrame) -> DataFrame:
    """Return each actor's connected component in the co-star graph, labelled by its minimum actor id."""
    components = connected_components(_to_memberships(materialize(leads, "leads")))
    return components.toDF("id", "circle_id", "circle_size")


def compute_degrees_of_separation(leads: DataFrame) -> DataFrame:
    """Compute each actor's ``hops`` from the actor with the most co-stars, or null if unreachable."""
    leads = _with_cast_sizes(leads)
    actors = _aggregate_actor_totals(_build_weighted_groups(leads))
    source_actor = actors.orderBy(F.desc("co_stars"), "id").first()
    source_id = F.lit(source_actor.id if source_actor else None).cast("int")
    memberships = _to_memberships(leads)
    distances = compute_shortest_distances(
        memberships, memberships.filter(F.col("member") == source_id)
    )
    all_actors = leads.select("id", source_id.alias("source_id")).distinct()
    return all_actors.join(distances.toDF("id", "hops"), "id", "left")


def compute_actor_centrality(
    leads: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each actor with ``co_stars``, normalized to a mean of 1.

    Scores propagate from actors to their groups and back, so an iteration is linear in the credit count.
    Both joins are salted: a hot actor or film key is split into shards of ``links_per_shard`` links.
    """
    links = materialize(
        _build_salted_links(_with_cast_sizes(leads), links_per_shard), "links"
    )
    scores = (
        links.select("id", "co_stars", "id_shards")
        .distinct()
        .withColumn("score", F.lit(1.0))
    )
    for iteration in range(1, iterations + 1):
        contribution = (F.col("score") / F.col("co_stars")).alias("share")
        group_totals = (
            scores.select("id", contribution, _explode_salts("id"))
            .join(links, ["id", "id_salt"])
            .groupBy("group", "group_shards")
            .agg(F.sum("share").alias("total"))
        )
        scores = (
            group_totals.select("group", "total", _explode_salts("group"))
            .join(links, ["group", "group_salt"])
            .groupBy("id", "co_stars", "id_shards")
            .agg(
                (1 - damping + damping * F.sum(F.col("weight") * F.col("total"))).alias(
                    "score"
                )
            )
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return scores.select("id", "co_stars", "score")


def _with_cast_sizes(leads: DataFrame) -> DataFrame:
    leads = materialize(leads, "leads")
    sizes = leads.groupBy("movie_id").agg(F.count("*").alias("cast_size"))
    return materialize(skew_join(leads, sizes, "movie_id"), "sized-leads")


def _find_repeat_pair_candidates(leads: DataFrame) -> DataFrame:
    """Return distinct ``id_a, id_b, movie_id`` rows for every shared film of pairs sharing two or more.

    Such a pair must share a film that is neither actor's largest by cast size. Each actor's largest film
    is therefore excluded from the self-join, so a film with a huge cast generates no pairs. Of a pair's
    two excluded films only the smaller can be shared, which a single lookup join checks. The result also
    includes some pairs that share only one film.
    """
    largest_films = leads.groupBy("id").agg(
        F.max(F.struct("cast_size", "movie_id")).alias("largest")
    )
    other_films = skew_join(leads, largest_films, "id").filter(
        "movie_id != largest.movie_id"
    )
    a_is_smaller = F.col("a.largest") <= F.col("b.largest")
    candidates = generate_candidate_pairs(
        other_films, "movie_id", "id", "cast_size"
    ).select(
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        F.col("a.movie_id").alias("matched_in"),
        F.when(a_is_smaller, F.col("b.id")).otherwise(F.col("a.id")).alias("id"),
        F.least("a.largest", "b.largest")["movie_id"].alias("movie_id"),
    )
    joined = candidates.join(
        leads.withColumn("also_in", F.col("movie_id")), ["id", "movie_id"], "left"
    )
    movie_id = F.explode(F.array("matched_in", "also_in")).alias("movie_id")
    return joined.select("id_a", "id_b", movie_id).dropna().distinct()


def _build_weighted_groups(leads: DataFrame) -> DataFrame:
    """Build actor groups such that the weights of the groups shared by any two co-stars sum to 1.

    Each film is a group of weight 1. A pair with n shared films adds a correction group of weight 1 - n.
    """
    film_groups = leads.select(
        "id",
        F.concat(F.lit("film "), "movie_id").alias("group"),
        F.col("cast_size").alias("group_size"),
        F.lit(1).alias("weight"),
    )
    pair_counts = _find_repeat_pair_candidates(leads).groupBy("id_a", "id_b").count()
    corrections = pair_counts.filter(F.col("count") >= 2).select(
        F.explode(F.array("id_a", "id_b")).alias("id"),
        F.concat_ws(" ", F.lit("pair"), "id_a", "id_b").alias("group"),
        F.lit(2).alias("group_size"),
        (1 - F.col("count")).alias("weight"),
    )
    return film_groups.unionByName(corrections)


def _aggregate_actor_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("id").agg(
        F.sum(F.col("weight") * (F.col("group_size") - 1)).alias("co_stars"),
        F.sum("weight").alias("total_weight"),
        F.count("*").alias("groups"),
    )


def _build_salted_links(leads: DataFrame, links_per_shard: int) -> DataFrame:
    """Build weighted actor-group links for actors with co-stars, with a salt for each join key."""
    groups = materialize(_build_weighted_groups(leads), "groups")
    actors = _aggregate_actor_totals(groups).filter(F.col("co_stars") > 0)
    # Group totals include the actor's own contribution. A singleton group of opposite weight cancels it.
    self_corrections = actors.select(
        "id",
        F.concat(F.lit("self "), "id").alias("group"),
        F.lit(1).alias("group_size"),
        (-F.col("total_weight")).alias("weight"),
    )
    return (
        skew_join(groups.unionByName(self_corrections), actors, "id")
        .withColumn("id_shards", F.ceil(F.col("groups") / links_per_shard))
        .withColumn("group_shards", F.ceil(F.col("group_size") / links_per_shard))
        .withColumn("id_salt", F.pmod(F.hash("group"), "id_shards"))
        .withColumn("group_salt", F.pmod(F.hash("id"), "group_shards"))
    )


def _to_memberships(leads: DataFrame) -> DataFrame:
    return leads.select(F.col("movie_id").alias("group"), F.col("id").alias("member"))


def _explode_salts(key: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{key}_shards") - 1)).alias(
        f"{key}_salt"
    )
