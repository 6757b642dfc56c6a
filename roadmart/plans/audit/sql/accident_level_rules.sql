WITH cleaned AS (
    FROM {{cleaned_raw}} WHERE id IS NOT NULL
), people AS (
    SELECT id, max(mortos) AS dead, max(feridos_leves) + max(feridos_graves) AS injured,
           max(ilesos) + max(ignorados) AS rest
    FROM cleaned WHERE pesid <> '0' GROUP BY id, pesid
), stated AS (
    SELECT id, max(pessoas) AS stated_people, max(feridos) AS stated_injured,
           bool_or(contains(classificacao_acidente, 'morta')) AS says_deaths,
           bool_or(regexp_matches(classificacao_acidente, 'sem vít|sem vit')) AS says_no_victims
    FROM cleaned GROUP BY id
)
SELECT id, stated_people, coalesce(sum(dead + injured + rest), 0)::BIGINT AS counted_people,
       stated_injured, coalesce(sum(injured), 0)::BIGINT AS counted_injured,
       coalesce(sum(dead), 0)::BIGINT AS counted_deaths,
       stated_people <> counted_people OR stated_injured <> counted_injured AS totals_differ,
       (says_deaths AND counted_deaths = 0)
           OR (says_no_victims AND (counted_deaths > 0 OR counted_injured > 0)) AS label_differs
FROM stated LEFT JOIN people USING (id)
GROUP BY id, stated_people, stated_injured, says_deaths, says_no_victims
HAVING totals_differ OR label_differs
