SELECT table_name, column_name, counts[1] AS n_rows, counts[1] - counts[2] AS n_null, counts[2] - counts[3] AS n_blank
FROM (
    SELECT 'enrollments' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM enrollments)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'course_access' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM course_access)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'products' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM products)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'persons' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM persons)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'classes' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM classes)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'billing_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM billing_transactions)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'activities' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM activities)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'legacy_scores' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM legacy_scores)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'current_scores' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
                 FROM current_scores)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
