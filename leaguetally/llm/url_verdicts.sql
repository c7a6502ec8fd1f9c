WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, start, site_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, site || start AS rule,
    -- The verdict of a URL that is spelt as it resolves. Other spellings are tested by hand.
    coalesce(site_verdict, if(
        list_has_any(regexp_split_to_array(host, '[.-]')[:-2],
            ['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']),
        'block', 'allow')) AS verdict
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
