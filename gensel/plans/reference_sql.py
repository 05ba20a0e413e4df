"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Every statement reads the input tables as views named after them
(``roster_lines``, ``feature_catalog``, ``candidate_scores``, ...) and
returns the rows of the job of the same name. They are written independently
of the Spark code, in plain relational terms, and serve as its test oracle.
"""

from __future__ import annotations

# The 31 feature slots of a roster line in slot order (fields 17..47); slot 30 has no name.
FEATURE_NAMES = [
    "Weak_foot", "Skill_Moves", "Ball_Control", "Dribbling", "Marking", "Sliding_Tackle",
    "Standing_Tackle", "Aggression", "Reactions", "Attacking_Position", "Interceptions", "Vision",
    "Composure", "Crossing", "Short_Pass", "Long_Pass", "Acceleration", "Speed", "Stamina",
    "Strength", "Balance", "Agility", "Jumping", "Heading", "Shot_Power", "Finishing", "Long_Shots",
    "Freekick_Accuracy", "Penalties", "Volleys",
]
SLOT_COLUMNS = FEATURE_NAMES + ["feature_30"]

_ATTACKING = "('ST','LF','CF','RF','LW','CAM','RW','LM','RM')"
_STANDARD = "('ST','LF','CF','RF','LW','CAM','RW','LM','RM','GK','CB','LB','RB','CDM','CM','LWB','RWB')"
_FEATURES = ", ".join(SLOT_COLUMNS)
_MODEL_FEATURES = ", ".join(FEATURE_NAMES)
_TYPED = ",\n    ".join(f"TRY_CAST(f[{18 + s}] AS BIGINT) AS {c}" for s, c in enumerate(SLOT_COLUMNS))

ROSTER_CTES = f"""
checked AS (
  SELECT feed, line_no, received_at, line, string_split(line, ',') AS f,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(string_split(line, ',')) < 48 THEN 'short'
         WHEN NOT list_bool_and(list_transform(string_split(line, ',')[18:48],
              lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'bad_feature'
    END AS reason
  FROM roster_lines
),
valid AS (
  SELECT feed, line_no, received_at, f[1] AS name, f[2] AS nationality, f[5] AS club, f[16] AS positions,
    {_TYPED}
  FROM checked WHERE reason IS NULL
),
exploded AS (
  SELECT *, unnest(string_split(positions, '/')) AS tag,
            unnest(generate_series(1, len(string_split(positions, '/')))) AS slot
  FROM valid
),
examples AS (
  SELECT feed, line_no, CAST(slot AS INTEGER) AS slot, name, nationality, tag,
         CAST(CASE WHEN tag IN {_ATTACKING} THEN 1 ELSE 0 END AS INTEGER) AS label, {_MODEL_FEATURES}
  FROM exploded WHERE tag <> '' AND NOT contains(tag, 'GK')
)"""

_SPLIT = "CAST(('0x' || substr(md5('split:12:' || name), 1, 8)) AS BIGINT)"
_TRAIN = f"({_SPLIT} / 4294967296.0 < 0.7)"

_COMPAT_TAGS = """
compat_pieces AS (
  SELECT *,
    CASE WHEN length(positions) - length(replace(positions, '/', '')) = 0 THEN [positions]
         WHEN length(positions) - length(replace(positions, '/', '')) = 1 THEN string_split(positions, '/')
         ELSE [split_part(positions, '/', 1), split_part(positions, '/', 2),
               substr(positions, length(split_part(positions, '/', 1)) + length(split_part(positions, '/', 2)) + 3)]
    END AS t
  FROM valid
),
compat_lists AS (
  SELECT *, list_concat(
      CASE WHEN len(t) > 1 THEN t[1:2] WHEN NOT contains(positions, 'GK') THEN t ELSE []::VARCHAR[] END,
      CASE WHEN length(positions) > 7 THEN [t[-1]] ELSE []::VARCHAR[] END) AS tags
  FROM compat_pieces
)"""

INGEST_ROSTER_FILES = f"""
WITH {ROSTER_CTES}
SELECT feed, line_no, received_at, name, nationality, club, positions, {_FEATURES} FROM valid
"""

BUILD_LABELLED_EXAMPLES = f"""
WITH {ROSTER_CTES}
SELECT feed, line_no, slot, name, tag, label, {_MODEL_FEATURES} FROM examples
"""

BUILD_LABELLED_EXAMPLES_COMPAT = f"""
WITH {ROSTER_CTES}, {_COMPAT_TAGS},
ex AS (
  SELECT *, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS slot FROM compat_lists
)
SELECT feed, line_no, CAST(slot AS INTEGER) AS slot, name, tag,
       CAST(CASE WHEN tag IN {_ATTACKING} THEN 1 ELSE 0 END AS INTEGER) AS label, {_MODEL_FEATURES}
FROM ex
"""

QUARANTINE_REPORT = f"""
WITH {ROSTER_CTES}
SELECT feed, reason, COUNT(*) AS n_lines, MIN(line_no) AS first_line_no
FROM checked WHERE reason IS NOT NULL GROUP BY feed, reason
"""

FEED_VOLUME_REPORT = f"""
WITH {ROSTER_CTES},
per_feed AS (
  SELECT feed, COUNT(*) AS n_lines, MIN(received_at) AS first_received, MAX(received_at) AS last_received
  FROM roster_lines GROUP BY feed
)
SELECT p.feed, p.n_lines,
  (SELECT COUNT(*) FROM valid v WHERE v.feed = p.feed) AS n_valid,
  (SELECT COUNT(*) FROM examples e WHERE e.feed = p.feed) AS n_examples,
  p.first_received, p.last_received,
  (SELECT COUNT(*) FROM roster_lines r WHERE r.feed = p.feed AND r.received_at > p.first_received + INTERVAL 24 HOUR) AS n_late
FROM per_feed p
"""

DUPLICATE_ROSTER_LINES = """
SELECT line, COUNT(*) AS n_copies, COUNT(DISTINCT feed) AS n_feeds,
  arg_min(feed, (received_at, feed, line_no)) AS first_feed,
  arg_min(line_no, (received_at, feed, line_no)) AS first_line_no
FROM roster_lines GROUP BY line HAVING COUNT(*) > 1
"""

UNKNOWN_TAGS = f"""
WITH {ROSTER_CTES}
SELECT tag, COUNT(*) AS n_tags, COUNT(DISTINCT (feed, line_no)) AS n_records,
       upper(trim(tag)) IN {_STANDARD} AS fixable
FROM exploded WHERE tag <> '' AND tag NOT IN {_STANDARD}
GROUP BY tag
"""

COMPAT_VS_DEFAULT_DIFF = f"""
WITH {ROSTER_CTES}, {_COMPAT_TAGS},
d AS (
  SELECT feed, line_no, positions,
    list_transform(list_filter(string_split(positions, '/'), lambda x: x <> '' AND NOT contains(x, 'GK')),
                   lambda x: CAST(CASE WHEN x IN {_ATTACKING} THEN 1 ELSE 0 END AS INTEGER)) AS default_labels,
    list_transform(tags, lambda x: CAST(CASE WHEN x IN {_ATTACKING} THEN 1 ELSE 0 END AS INTEGER)) AS compat_labels
  FROM compat_lists
)
SELECT * FROM d WHERE default_labels <> compat_labels
"""

EXAMPLES_PER_RECORD = f"""
WITH {ROSTER_CTES},
per AS (
  SELECT v.feed, v.line_no, COUNT(e.slot) AS k,
         COALESCE(bool_or(e.label = 1) AND bool_or(e.label = 0), false) AS mixed
  FROM valid v LEFT JOIN examples e ON e.feed = v.feed AND e.line_no = v.line_no
  GROUP BY v.feed, v.line_no
)
SELECT CAST(k AS INTEGER) AS k, COUNT(*) AS n_records, SUM(CAST(mixed AS BIGINT)) AS n_mixed FROM per GROUP BY k
"""

FEATURE_PROFILE = f"""
WITH {ROSTER_CTES},
long AS (
  SELECT unnest(generate_series(0, 30)) AS slot, unnest([{_FEATURES}]) AS v FROM valid
)
SELECT CAST(l.slot AS INTEGER) AS slot, c.name AS feature, COUNT(v) AS n, MIN(v) AS min, MAX(v) AS max,
       AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, COUNT(DISTINCT v) AS n_distinct
FROM long l JOIN feature_catalog c ON c.slot = l.slot
GROUP BY l.slot, c.name
"""

LABEL_RATE_BY_NATIONALITY = f"""
WITH {ROSTER_CTES},
per AS (SELECT nationality, COUNT(*) AS n_examples, SUM(label) AS n_pos FROM examples GROUP BY nationality)
SELECT nationality, n_examples, CAST(n_pos AS BIGINT) AS n_pos, n_pos / n_examples AS rate,
       n_examples / SUM(n_examples) OVER () AS share
FROM per
"""

NAMESAKE_CONFLICTS = f"""
WITH {ROSTER_CTES}
SELECT name, COUNT(*) AS n_records, COUNT(DISTINCT [{_FEATURES}]) AS n_versions,
       COUNT(DISTINCT feed) AS n_feeds, COUNT(DISTINCT nationality) AS n_nationalities
FROM valid GROUP BY name HAVING COUNT(DISTINCT [{_FEATURES}]) >= 2
"""

HOLDOUT_SPLIT_ASSIGNMENT = f"""
WITH {ROSTER_CTES}
SELECT name, {_SPLIT} AS h, CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END AS split, COUNT(*) AS n_records
FROM valid GROUP BY name
"""

CLASS_BALANCE_BY_SPLIT = f"""
WITH {ROSTER_CTES},
per AS (
  SELECT CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END AS split, label,
         COUNT(*) AS n_examples, COUNT(DISTINCT name) AS n_names
  FROM examples GROUP BY 1, 2
)
SELECT split, label, n_examples, n_names, n_examples / SUM(n_examples) OVER (PARTITION BY split) AS share FROM per
"""

FILTER_BY_TAG_COUNT = """
WITH l AS (SELECT feed, line_no, string_split(line, ',') AS f FROM roster_lines)
SELECT feed, line_no, f[16] AS positions, CAST(len(string_split(f[16], '/')) AS INTEGER) AS n_tags
FROM l WHERE len(f) >= 16 AND len(string_split(f[16], '/')) BETWEEN 2 AND 3
"""

DROP_SENTINEL_ROWS = """
WITH l AS (SELECT feed, line_no, string_split(line, ',') AS f FROM roster_lines)
SELECT feed, line_no, f[7] AS club_kit FROM l WHERE len(f) >= 7 AND f[7] <> '?'
"""

TAG_AT_POSITION = """
WITH l AS (SELECT feed, line_no, string_split(line, ',')[16] AS p FROM roster_lines
           WHERE len(string_split(line, ',')) >= 16)
SELECT feed, line_no, p AS positions,
  split_part(p, '/', 1) AS tag_1,
  CASE WHEN contains(p, '/') THEN split_part(p, '/', 2) END AS tag_2,
  CASE WHEN length(p) - length(replace(p, '/', '')) >= 2
       THEN substr(p, length(split_part(p, '/', 1)) + length(split_part(p, '/', 2)) + 3) END AS tag_rest
FROM l
"""

MASK_FEATURES_ZERO = f"""
WITH {ROSTER_CTES}
SELECT feed, line_no, slot, label,
  {", ".join(("" if n in ("Marking", "Finishing") else "0 * ") + n + " AS " + n for n in FEATURE_NAMES)}
FROM examples
"""

APPLY_SELECTED_FEATURES = f"""
WITH {ROSTER_CTES}
SELECT feed, line_no, slot, label, Marking, Finishing FROM examples
"""

# -- history ---------------------------------------------------------------------

HISTORY_CTE = """
hist AS (
  SELECT run_id, generation, candidate, mask, CAST(len(list_filter(mask, lambda b: b = 1)) AS INTEGER) AS n_selected,
         fitness, logged_at
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, generation, candidate
                                     ORDER BY logged_at DESC, fitness DESC NULLS LAST, mask ASC) AS rn
        FROM candidate_scores) WHERE rn = 1
)"""

APPEND_SEARCH_HISTORY = f"""
WITH {HISTORY_CTE}
SELECT * FROM hist
"""

GENERATION_SUMMARY = f"""
WITH {HISTORY_CTE}
SELECT run_id, generation, COUNT(*) AS n_candidates, COUNT(fitness) AS n_scored, SUM(fitness) AS total_fitness,
       AVG(fitness) AS mean_fitness, MAX(fitness) AS max_fitness, MIN(fitness) AS min_fitness
FROM hist GROUP BY run_id, generation
"""

RANK_CANDIDATES = f"""
WITH {HISTORY_CTE},
r AS (
  SELECT run_id, generation, candidate, fitness,
    CAST(row_number() OVER (PARTITION BY run_id, generation ORDER BY fitness, candidate) AS INTEGER) AS rank,
    COUNT(*) OVER (PARTITION BY run_id, generation) AS n
  FROM hist WHERE fitness IS NOT NULL
)
SELECT run_id, generation, candidate, fitness, rank, rank / (n * (n + 1) / 2) AS probability FROM r
"""

SHARE_WEIGHTS = f"""
WITH {HISTORY_CTE},
s AS (
  SELECT run_id, generation, candidate, fitness,
    SUM(fitness) OVER (PARTITION BY run_id, generation) AS total, COUNT(*) OVER (PARTITION BY run_id, generation) AS n
  FROM hist WHERE fitness IS NOT NULL
)
SELECT run_id, generation, candidate, fitness,
  CAST(CASE WHEN total <> 0 THEN floor(fitness / total * n) END AS INTEGER) AS weight
FROM s
"""

BEST_CANDIDATE_PER_RUN = f"""
WITH {HISTORY_CTE},
b AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fitness DESC, n_selected, generation, candidate) AS rn
  FROM hist WHERE fitness IS NOT NULL
),
best AS (SELECT * FROM b WHERE rn = 1),
names AS (SELECT list(name ORDER BY slot) AS names FROM feature_catalog),
slots AS (
  SELECT run_id, list_filter(generate_series(0, len(mask) - 1), lambda i: mask[i + 1] = 1) AS selected_slots FROM best
)
SELECT best.run_id, generation, candidate, mask, fitness, n_selected,
  list_transform(s.selected_slots, lambda i: CAST(i AS INTEGER)) AS selected_slots,
  list_transform(s.selected_slots, lambda i: names.names[i + 1]) AS features
FROM best JOIN slots s ON s.run_id = best.run_id, names
"""

FITNESS_PROGRESS = f"""
WITH {HISTORY_CTE},
per AS (
  SELECT run_id, generation, MAX(fitness) AS gen_best, AVG(fitness) AS gen_mean
  FROM hist WHERE fitness IS NOT NULL GROUP BY run_id, generation
),
p AS (
  SELECT *, MAX(gen_best) OVER (PARTITION BY run_id ORDER BY generation ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
         MAX(gen_best) OVER (PARTITION BY run_id ORDER BY generation ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM per
),
q AS (SELECT *, (prev_best IS NULL OR gen_best > prev_best) AS improved FROM p)
SELECT run_id, generation, gen_best, gen_mean, best_so_far, improved,
  CAST(generation - MAX(CASE WHEN improved THEN generation END) OVER (PARTITION BY run_id ORDER BY generation
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS since_improvement
FROM q
"""

MASK_DIVERSITY = f"""
WITH {HISTORY_CTE},
kept AS (SELECT h.* FROM hist h JOIN search_runs r ON r.run_id = h.run_id WHERE len(h.mask) = r.n_features),
pairs AS (
  SELECT a.run_id, a.generation, AVG(len(list_filter(generate_series(1, len(a.mask)), lambda i: a.mask[i] <> b.mask[i]))) AS mh
  FROM kept a JOIN kept b ON a.run_id = b.run_id AND a.generation = b.generation AND a.candidate < b.candidate
  GROUP BY a.run_id, a.generation
)
SELECT k.run_id, k.generation, COUNT(*) AS n_masks, COUNT(DISTINCT k.mask) AS n_distinct,
  CASE WHEN COUNT(*) >= 2 THEN ANY_VALUE(p.mh) END AS mean_hamming,
  AVG(len(list_filter(k.mask, lambda b: b = 1))) AS mean_ones
FROM kept k LEFT JOIN pairs p ON p.run_id = k.run_id AND p.generation = k.generation
GROUP BY k.run_id, k.generation
"""

FEATURE_INCLUSION_FREQUENCY = f"""
WITH {HISTORY_CTE},
kept AS (SELECT h.* FROM hist h JOIN search_runs r ON r.run_id = h.run_id WHERE len(h.mask) = r.n_features),
last AS (SELECT run_id, MAX(generation) AS g FROM kept GROUP BY run_id),
bits AS (
  SELECT k.run_id, k.generation = l.g AS is_last, unnest(generate_series(0, len(k.mask) - 1)) AS slot, unnest(k.mask) AS bit
  FROM kept k JOIN last l ON l.run_id = k.run_id
)
SELECT b.run_id, CAST(b.slot AS INTEGER) AS slot, c.name AS feature,
  AVG(CASE WHEN bit = 1 THEN 1.0 ELSE 0.0 END) AS share_all,
  AVG(CASE WHEN is_last THEN (CASE WHEN bit = 1 THEN 1.0 ELSE 0.0 END) END) AS share_last
FROM bits b LEFT JOIN feature_catalog c ON c.slot = b.slot
GROUP BY b.run_id, b.slot, c.name
"""

REPEATED_MASK_REUSE = f"""
WITH {HISTORY_CTE},
m AS (SELECT run_id, mask, COUNT(*) AS k, MAX(fitness) - MIN(fitness) AS spread FROM hist GROUP BY run_id, mask)
SELECT run_id, SUM(k) AS n_rows, COUNT(*) AS n_distinct_masks, SUM(k) - COUNT(*) AS repeat_fits,
  COUNT(*) FILTER (WHERE k > 1 AND spread > 1e-9) AS n_inconsistent,
  COALESCE(MAX(spread) FILTER (WHERE k > 1 AND spread > 1e-9), 0.0) AS max_spread
FROM m GROUP BY run_id
"""

TIED_GENERATIONS = f"""
WITH {HISTORY_CTE},
v AS (SELECT run_id, generation, fitness, COUNT(*) AS k FROM hist WHERE fitness IS NOT NULL GROUP BY 1, 2, 3)
SELECT run_id, generation, SUM(k) AS n_scored, COUNT(*) AS n_distinct_fitness, MAX(k) / SUM(k) AS top_share,
       COUNT(*) = 1 AS all_tied
FROM v GROUP BY run_id, generation
"""

RUN_STATUS_REPORT = f"""
WITH {HISTORY_CTE},
raw AS (SELECT run_id, COUNT(*) AS n_rows FROM candidate_scores GROUP BY run_id),
keys AS (SELECT run_id, COUNT(*) AS n_keys, COUNT(*) FILTER (WHERE fitness IS NULL) AS n_null FROM hist GROUP BY run_id),
comp AS (
  SELECT h.run_id, h.generation FROM hist h JOIN search_runs r ON r.run_id = h.run_id
  WHERE h.candidate >= 0 AND h.candidate < r.population
  GROUP BY h.run_id, h.generation, r.population HAVING COUNT(DISTINCT h.candidate) = r.population
),
ncomp AS (SELECT run_id, COUNT(*) AS c FROM comp GROUP BY run_id),
firstgap AS (
  SELECT r.run_id, MIN(g) AS resume_from
  FROM search_runs r, generate_series(1, (SELECT COALESCE(MAX(generation), 0) + 1 FROM hist)) AS gs(g)
  WHERE NOT EXISTS (SELECT 1 FROM comp c WHERE c.run_id = r.run_id AND c.generation = gs.g)
  GROUP BY r.run_id
)
SELECT r.run_id, r.run_name, COALESCE(raw.n_rows, 0) AS n_rows, COALESCE(raw.n_rows, 0) - COALESCE(keys.n_keys, 0) AS n_repeated,
  COALESCE(keys.n_null, 0) AS n_null_fitness, COALESCE(ncomp.c, 0) AS complete_generations,
  CASE WHEN r.finished_at IS NULL THEN 'stopped' ELSE 'finished' END AS status,
  CAST(CASE WHEN r.finished_at IS NULL THEN f.resume_from END AS INTEGER) AS resume_from
FROM search_runs r LEFT JOIN raw ON raw.run_id = r.run_id LEFT JOIN keys ON keys.run_id = r.run_id
LEFT JOIN ncomp ON ncomp.run_id = r.run_id LEFT JOIN firstgap f ON f.run_id = r.run_id
"""

SETTINGS_COMPARISON = f"""
WITH {HISTORY_CTE},
best AS (SELECT run_id, MAX(fitness) AS best FROM hist WHERE fitness IS NOT NULL GROUP BY run_id)
SELECT population, generations, mutation_rate, selection, COUNT(*) AS n_runs, AVG(best) AS mean_best,
       MAX(best) AS max_best, COUNT(*) FILTER (WHERE finished_at IS NULL) AS n_stopped
FROM search_runs r JOIN best b ON b.run_id = r.run_id
GROUP BY population, generations, mutation_rate, selection
"""

RESOLVE_SUBSET_NAMES = """
WITH el AS (
  SELECT request_id, unnest(features) AS raw, unnest(generate_series(0, len(features) - 1)) AS position
  FROM subset_requests WHERE features IS NOT NULL
),
m AS (
  SELECT el.*, c.name AS feature, c.slot AS slot
  FROM el LEFT JOIN feature_catalog c
    ON c.slot < 30 AND lower(c.name) = lower(regexp_replace(el.raw, '^\\s+|\\s+$', '', 'g'))
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, slot ORDER BY position) AS k FROM m
)
SELECT request_id, CAST(position AS INTEGER) AS position, raw,
  CASE WHEN raw IS NULL THEN 'null'
       WHEN regexp_replace(raw, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
       WHEN feature IS NULL THEN 'unknown'
       WHEN k > 1 THEN 'repeat' ELSE 'ok' END AS status,
  feature, CAST(slot AS INTEGER) AS slot
FROM r
"""

_TEST_EXAMPLES = f"WITH {ROSTER_CTES}, test AS (SELECT * FROM examples WHERE NOT {_TRAIN})"


def _curve(score: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    return f"""
pts AS (
  SELECT {g}{score} AS score, SUM(label) AS p, COUNT(*) - SUM(label) AS n FROM test GROUP BY {g}{score}
),
cum AS (
  SELECT *, SUM(p) OVER ({part} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
            SUM(n) OVER ({part} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
            SUM(p) OVER ({part}) AS p_total, SUM(n) OVER ({part}) AS n_total
  FROM pts
),
prec AS (
  SELECT *, tp / (tp + fp) AS precision FROM cum
),
curve AS (
  SELECT *, COALESCE(LAG(precision) OVER ({part} ORDER BY score DESC), precision) AS previous FROM prec
)"""


AREA_UNDER_ROC = f"""
{_TEST_EXAMPLES}, {_curve("Finishing", None)}
SELECT 'Finishing' AS score_feature, CAST(MAX(p_total) AS BIGINT) AS n_pos, CAST(MAX(n_total) AS BIGINT) AS n_neg,
  SUM(n / n_total * (2 * tp - p) / (2 * p_total)) AS auroc,
  SUM(p / p_total * (precision + previous) / 2) AS aupr
FROM curve
"""

AREA_UNDER_PR_BY_GROUP = f"""
{_TEST_EXAMPLES}, {_curve("Finishing", "nationality")}
SELECT nationality, CAST(MAX(p_total) AS BIGINT) AS n_pos, CAST(MAX(n_total) AS BIGINT) AS n_neg,
  CASE WHEN MAX(p_total) > 0 THEN SUM(p / p_total * (precision + previous) / 2) END AS aupr
FROM curve GROUP BY nationality
"""

AREA_UNDER_ROC_BY_GROUP = f"""
{_TEST_EXAMPLES}, {_curve("Finishing", "nationality")}
SELECT nationality, CAST(MAX(p_total) AS BIGINT) AS n_pos, CAST(MAX(n_total) AS BIGINT) AS n_neg,
  CASE WHEN MAX(p_total) > 0 AND MAX(n_total) > 0 THEN SUM(n / n_total * (2 * tp - p) / (2 * p_total)) END AS auroc
FROM curve GROUP BY nationality
"""

SCORE_CURVE_POINTS = f"""
{_TEST_EXAMPLES}, {_curve("Finishing", None)}
SELECT score, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, tp / p_total AS recall, fp / n_total AS fpr
FROM curve
"""

SINGLE_FEATURE_SCORE_AUPR = f"""
{_TEST_EXAMPLES},
long AS (SELECT label, unnest(generate_series(0, 29)) AS slot, unnest([{_MODEL_FEATURES}]) AS v FROM test),
pts AS (SELECT slot, v AS score, SUM(label) AS p, COUNT(*) - SUM(label) AS n FROM long GROUP BY slot, v),
cum AS (
  SELECT *, SUM(p) OVER (PARTITION BY slot ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
            SUM(n) OVER (PARTITION BY slot ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
            SUM(p) OVER (PARTITION BY slot) AS p_total, SUM(n) OVER (PARTITION BY slot) AS n_total
  FROM pts
),
prec AS (SELECT *, tp / (tp + fp) AS precision FROM cum),
curve AS (SELECT *, COALESCE(LAG(precision) OVER (PARTITION BY slot ORDER BY score DESC), precision) AS previous FROM prec)
SELECT CAST(c.slot AS INTEGER) AS slot, fc.name AS feature,
  SUM(p / p_total * (precision + previous) / 2) AS aupr, SUM(n / n_total * (2 * tp - p) / (2 * p_total)) AS auroc
FROM curve c JOIN feature_catalog fc ON fc.slot = c.slot GROUP BY c.slot, fc.name
"""

FEATURE_LABEL_ASSOCIATION = f"""
WITH {ROSTER_CTES}, train AS (SELECT * FROM examples WHERE {_TRAIN}),
long AS (SELECT CAST(label AS DOUBLE) AS y, unnest(generate_series(0, 29)) AS slot,
                unnest([{", ".join(f"CAST({n} AS DOUBLE)" for n in FEATURE_NAMES)}]) AS x FROM train),
a AS (
  SELECT slot, AVG(x) FILTER (WHERE y = 1) AS mean_pos, AVG(x) FILTER (WHERE y = 0) AS mean_neg,
         COVAR_POP(x, y) AS covar, STDDEV_SAMP(x) AS stddev, CORR(x, y) AS corr
  FROM long GROUP BY slot
)
SELECT CAST(a.slot AS INTEGER) AS slot, c.name AS feature, mean_pos, mean_neg, covar, stddev,
  CASE WHEN stddev <> 0 THEN covar / stddev END AS g, corr,
  COALESCE(abs(CASE WHEN stddev <> 0 THEN covar / stddev END) > 0.24, false) AS active_alone
FROM a JOIN feature_catalog c ON c.slot = a.slot
"""

FEED_GLOB_COVERAGE = f"""
WITH {ROSTER_CTES},
feeds AS (SELECT DISTINCT feed FROM roster_lines),
per_feed AS (
  SELECT f.feed, (SELECT COUNT(*) FROM valid v WHERE v.feed = f.feed) AS n_valid,
         (SELECT COUNT(*) FROM examples e WHERE e.feed = f.feed) AS n_examples
  FROM feeds f
)
SELECT r.run_id, r.feed_glob, COUNT(p.feed) AS n_feeds, COALESCE(SUM(p.n_valid), 0) AS n_valid,
       COALESCE(SUM(p.n_examples), 0) AS n_examples
FROM search_runs r LEFT JOIN per_feed p
  ON p.feed LIKE replace(replace(replace(replace(r.feed_glob, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%') ESCAPE '\\'
GROUP BY r.run_id, r.feed_glob
"""

BEST_SUBSET_STABILITY = f"""
WITH {HISTORY_CTE},
b AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fitness DESC, n_selected, generation, candidate) AS rn
  FROM hist WHERE fitness IS NOT NULL
),
best AS (SELECT * FROM b WHERE rn = 1),
n AS (SELECT COUNT(*) AS n_runs FROM best)
SELECT CAST(c.slot AS INTEGER) AS slot, c.name AS feature, n.n_runs,
  (SELECT COUNT(*) FROM best WHERE len(best.mask) > c.slot AND best.mask[c.slot + 1] = 1) AS n_selected,
  CASE WHEN n.n_runs > 0 THEN (SELECT COUNT(*) FROM best WHERE len(best.mask) > c.slot AND best.mask[c.slot + 1] = 1) / n.n_runs END AS share
FROM feature_catalog c, n WHERE c.slot < 30
"""

QUERIES = {
    "ingest_roster_files": INGEST_ROSTER_FILES,
    "build_labelled_examples": BUILD_LABELLED_EXAMPLES,
    "build_labelled_examples_compat": BUILD_LABELLED_EXAMPLES_COMPAT,
    "quarantine_report": QUARANTINE_REPORT,
    "feed_volume_report": FEED_VOLUME_REPORT,
    "duplicate_roster_lines": DUPLICATE_ROSTER_LINES,
    "unknown_tags": UNKNOWN_TAGS,
    "compat_vs_default_diff": COMPAT_VS_DEFAULT_DIFF,
    "examples_per_record": EXAMPLES_PER_RECORD,
    "feature_profile": FEATURE_PROFILE,
    "label_rate_by_nationality": LABEL_RATE_BY_NATIONALITY,
    "namesake_conflicts": NAMESAKE_CONFLICTS,
    "holdout_split_assignment": HOLDOUT_SPLIT_ASSIGNMENT,
    "class_balance_by_split": CLASS_BALANCE_BY_SPLIT,
    "filter_by_tag_count": FILTER_BY_TAG_COUNT,
    "drop_sentinel_rows": DROP_SENTINEL_ROWS,
    "tag_at_position": TAG_AT_POSITION,
    "mask_features_zero": MASK_FEATURES_ZERO,
    "apply_selected_features": APPLY_SELECTED_FEATURES,
    "append_search_history": APPEND_SEARCH_HISTORY,
    "generation_summary": GENERATION_SUMMARY,
    "rank_candidates": RANK_CANDIDATES,
    "share_weights": SHARE_WEIGHTS,
    "best_candidate_per_run": BEST_CANDIDATE_PER_RUN,
    "fitness_progress": FITNESS_PROGRESS,
    "mask_diversity": MASK_DIVERSITY,
    "feature_inclusion_frequency": FEATURE_INCLUSION_FREQUENCY,
    "repeated_mask_reuse": REPEATED_MASK_REUSE,
    "tied_generations": TIED_GENERATIONS,
    "run_status_report": RUN_STATUS_REPORT,
    "settings_comparison": SETTINGS_COMPARISON,
    "resolve_subset_names": RESOLVE_SUBSET_NAMES,
    "area_under_roc": AREA_UNDER_ROC,
    "area_under_pr_by_group": AREA_UNDER_PR_BY_GROUP,
    "area_under_roc_by_group": AREA_UNDER_ROC_BY_GROUP,
    "score_curve_points": SCORE_CURVE_POINTS,
    "single_feature_score_aupr": SINGLE_FEATURE_SCORE_AUPR,
    "feature_label_association": FEATURE_LABEL_ASSOCIATION,
    "best_subset_stability": BEST_SUBSET_STABILITY,
    "streaming_roster_ingest": INGEST_ROSTER_FILES,
    "streaming_history_append": APPEND_SEARCH_HISTORY,
}
