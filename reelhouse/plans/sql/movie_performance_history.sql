-- Reference result of movie_performance_history, appended to warehouse_base.sql.
, seen AS (
    SELECT t.id, d.drop_no, d.run_at, h.title,
           CASE WHEN o.id IS NOT NULL AND t.revenue > 1 THEN
               {'movie_version_sk': h.movie_version_sk, 'revenue': t.revenue, 'budget': t.budget,
                'rating': coalesce(t.imdb_rating, 0), 'vote_count': coalesce(t.imdb_votes, 0),
                'popularity': coalesce(t.popularity, 0)} END AS state
    FROM typed t JOIN drops d ON d.load_id = t._load_id
    LEFT JOIN typed_ok o ON o._src = t._src AND o.id = t.id AND o._load_id = t._load_id
    LEFT JOIN movie_history h ON h.movie_id = t.id AND h.valid_from <= d.run_at
        AND (h.valid_to IS NULL OR h.valid_to > d.run_at)
    WHERE t._src = 'delivery'
), changed AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY drop_no) AS starts FROM seen
), runs AS (
    SELECT *, lead(run_at) OVER (PARTITION BY id ORDER BY drop_no) AS ended FROM changed WHERE starts
)
SELECT id AS movie_id, state.movie_version_sk AS movie_version_sk, title AS movie_title, state.revenue AS revenue,
       state.budget AS budget, state.rating AS rating, state.vote_count AS vote_count, state.popularity AS popularity,
       run_at AS valid_from, ended AS valid_to
FROM runs WHERE state IS NOT NULL
