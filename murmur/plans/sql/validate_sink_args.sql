WITH runs AS (SELECT run_id, job, argv, len(argv) AS n FROM launch_args),
flags AS (
  SELECT run_id, job, argv, n,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-db'))) AS i_db,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-collection', '--mongoCollection'))) AS i_coll,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongoConnstr', '--mongoConnStr'))) AS i_uri,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-host'))) AS i_host,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-port'))) AS i_port,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-username', '--mongo-user'))) AS i_user,
    list_last(list_filter(range(1, n + 1), lambda i: argv[i] IN ('--mongo-pass'))) AS i_pass
  FROM runs
),
vals AS (
  SELECT run_id, job,
    CASE WHEN i_db < n AND NOT starts_with(argv[i_db + 1], '--') THEN argv[i_db + 1] END AS db,
    CASE WHEN i_coll < n AND NOT starts_with(argv[i_coll + 1], '--') THEN argv[i_coll + 1] END AS coll,
    CASE WHEN i_uri < n AND NOT starts_with(argv[i_uri + 1], '--') THEN argv[i_uri + 1] END AS uri,
    CASE WHEN i_host < n AND NOT starts_with(argv[i_host + 1], '--') THEN argv[i_host + 1] END AS host,
    CASE WHEN i_port < n AND NOT starts_with(argv[i_port + 1], '--') THEN argv[i_port + 1] END AS port,
    CASE WHEN i_user < n AND NOT starts_with(argv[i_user + 1], '--') THEN argv[i_user + 1] END AS usr,
    CASE WHEN i_pass < n AND NOT starts_with(argv[i_pass + 1], '--') THEN argv[i_pass + 1] END AS pass
  FROM flags
),
checked AS (
  SELECT run_id, job,
    CASE WHEN job <> 'rolling_sentiment' THEN NULL
         WHEN db IS NULL THEN 'no_database'
         WHEN coll IS NULL THEN 'no_collection'
         WHEN uri IS NULL AND host IS NULL THEN 'no_address'
         WHEN usr IS NOT NULL AND pass IS NULL THEN 'no_password'
         WHEN port IS NOT NULL AND NOT coalesce(regexp_full_match(port, '[0-9]+') AND TRY_CAST(port AS INTEGER) BETWEEN 1 AND 65535, false)
              THEN 'bad_port'
    END AS problem
  FROM vals
)
SELECT run_id, job, problem IS NULL AS valid, problem FROM checked
