WITH m AS (SELECT id, text, list_filter([CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['coronavirus']) THEN 'coronavirus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['chinese', 'virus']) THEN 'chinese virus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid19']) THEN 'COVID19' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid-19']) THEN 'COVID-19' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['novel', 'coronavirus']) THEN 'novel coronavirus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['lockdown']) THEN 'lockdown' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covididiots']) THEN 'COVIDIDIOTS' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['social', 'distance']) THEN 'social distance' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['pandemic']) THEN 'pandemic' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['who']) THEN 'WHO' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['hygenic']) THEN 'hygenic' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['quarantine']) THEN 'quarantine' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['isolation']) THEN 'isolation' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['sanitizers']) THEN 'sanitizers' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['contagious']) THEN 'contagious' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['virus']) THEN 'virus' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['toilet', 'rolles']) THEN 'toilet rolles' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['community', 'spread']) THEN 'community spread' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['spread']) THEN 'spread' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['economy']) THEN 'economy' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['recession']) THEN 'recession' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['covid19out']) THEN 'Covid19Out' END, CASE WHEN list_has_all(regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[\p{L}\p{Nd}_-]+'), ['gocorona']) THEN 'gocorona' END], lambda x: x IS NOT NULL) AS matched FROM posts)
SELECT id, text, matched FROM m WHERE len(matched) > 0
