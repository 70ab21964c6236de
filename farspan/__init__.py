"""Label frequencies and dispersion metrics for very large point sets on Apache Spark.

The most common operators are re-exported here. See ``farspan.operators`` for the full set.
"""

import sys

from pyspark import cloudpickle

from farspan.operators.areas import area_report, label_areas
from farspan.operators.centers import assign_clusters, k_center_coreset
from farspan.operators.diameter import (
    diameter_exact,
    diameter_k_center,
    diameter_report,
    diameter_two_approx,
)
from farspan.operators.distances import farthest_point, nearest_center
from farspan.operators.diversity import diversity_maximize, greedy_diverse_subset
from farspan.operators.frequency import class_counts, most_frequent_class
from farspan.operators.hull import convex_hull, planar_diameter
from farspan.operators.pairs import avg_pairwise_distance, farthest_pair
from farspan.operators.sampling import sample_points
from farspan.operators.traversal import k_center, k_center_per_group
from farspan.points import as_planar, as_vectors, planar_to_vectors, project_xy
from farspan.sources.text import read_labeled_text, read_points

__version__ = "0.1.0"
__all__ = [
    "area_report",
    "as_planar",
    "as_vectors",
    "assign_clusters",
    "avg_pairwise_distance",
    "class_counts",
    "convex_hull",
    "diameter_exact",
    "diameter_k_center",
    "diameter_report",
    "diameter_two_approx",
    "diversity_maximize",
    "farthest_pair",
    "farthest_point",
    "greedy_diverse_subset",
    "k_center",
    "k_center_coreset",
    "k_center_per_group",
    "label_areas",
    "most_frequent_class",
    "nearest_center",
    "planar_diameter",
    "planar_to_vectors",
    "project_xy",
    "read_labeled_text",
    "read_points",
    "sample_points",
]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
