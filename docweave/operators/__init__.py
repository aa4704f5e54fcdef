"""DataFrame -> DataFrame operators over the stage tables.

current      newest row per key (max_by with map-side combine)
graph        flatten, edges, degrees, connected groups, quality, versions, co-occurrence, names
network      the network of component names over all documents, ranked by PageRank
analytics    counts, histogram, outliers, portfolios, domain and applicant views
index        the blended component search index
knn          exact k-nearest-neighbour scoring (NumPy in tasks, broadcast or tiled)
search       query preparation, flat/grouped/detail search, summaries, classification
ivf          spherical k-means cells and probe-and-rescore search
ranking      a global rank without a single-task window
files        registration, uri checks, duplicates, volumes, work lists, orphans
extraction   extraction upserts, problems, consolidated text, pending graphs, stage errors
responses    graph-reply validation and the merge into the graph table
vector_checks  vector quality classes and stale embeddings
models       model stages run through providers (text, documents, graphs, embeddings)
formatting   JSON hit parsing
monitoring   extraction lag and per-day stage throughput
"""
