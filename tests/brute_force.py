"""Plain Python versions of the core rules, for votes as ``(user_id, movie_id, rating, ts)``."""

from collections import defaultdict
from statistics import fmean


def latest(votes):
    sorted_votes = sorted(votes, key=lambda vote: (vote[3], vote[2]))
    return list({tuple(vote[:2]): tuple(vote[:4]) for vote in sorted_votes}.values())


def averages(votes):
    ratings = defaultdict(list)
    for _, movie, rating, _ in latest(votes):
        ratings[movie].append(rating)
    return [(movie, fmean(values), len(values)) for movie, values in ratings.items()]


def hours(votes):
    ratings = defaultdict(list)
    for _, movie, rating, ts in set(votes):
        ratings[movie, ts // 3_600 * 3_600].append(rating)
    return [(*key, len(values), fmean(values)) for key, values in ratings.items()]


def sessions(votes, gap=1_800):
    windows = []
    for user, _, rating, ts in sorted(set(votes), key=lambda vote: (vote[0], vote[3])):
        if not windows or windows[-1][0] != user or ts - windows[-1][1][-1] > gap:
            windows.append((user, [], []))
        windows[-1][1].append(ts)
        windows[-1][2].append(rating)
    return [
        (user, times[0], times[-1], len(times), fmean(ratings))
        for user, times, ratings in windows
    ]
