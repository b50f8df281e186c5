WITH parts AS (
    SELECT duration, count(*) AS item_count,
           regexp_extract(
               duration,
               replace('^P(?:nY)?(?:nM)?(?:(n)W)?(?:(n)D)?(?:T(?:(n)H)?(?:(n)M)?(?:(n)S)?)?$', 'n', '\d+(?:\.\d+)?'),
               ['w', 'd', 'h', 'm', 's']
           ) AS f,
           regexp_extract(duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', ['h', 'm', 's']) AS c
    FROM (${lookup_items})
    WHERE duration IS NOT NULL
    GROUP BY duration
)
SELECT duration, item_count,
       floor(concat('0', f.w)::DECIMAL(38, 18) * 604800 + concat('0', f.d)::DECIMAL(38, 18) * 86400
             + concat('0', f.h)::DECIMAL(38, 18) * 3600 + concat('0', f.m)::DECIMAL(38, 18) * 60
             + concat('0', f.s)::DECIMAL(38, 18))::BIGINT AS full_seconds,
       concat('0', c.h)::BIGINT * 3600 + concat('0', c.m)::BIGINT * 60 + concat('0', c.s)::BIGINT AS clock_seconds,
       CASE WHEN full_seconds < 1 THEN '0.00 milliseconds'
            WHEN full_seconds < 60 THEN printf('%.2f seconds', full_seconds::DOUBLE)
            WHEN full_seconds < 3600 THEN printf('%.2f minutes', full_seconds / 60)
            ELSE printf('%.2f hours', full_seconds / 3600) END AS label
FROM parts
