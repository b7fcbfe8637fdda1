"""An exact Jaccard self-join on word shingles that uses set relations to skip redundant work.

The two skipping techniques come from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (VLDB 2017).

1. `profiles` orders shingles by ascending frequency and deduplicates identical sets.
2. `candidates` indexes each set's prefix of rare shingles, and skips through posting lists by block.
3. `answers` compares a pivot with its candidate group, and derives other distances from the pivot's.
4. `join` groups the matches into connected components and joins these back to the documents.

No step emits pairs, and `tiles` distributes long posting lists and large groups across tasks.
"""

from hailgrid.llm.jaccard.join import drop_near_duplicates, similarity_groups
from hailgrid.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similarity_groups"]
