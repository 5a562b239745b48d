-- The codes that stand for one named country.
SELECT m49_code, country_name FROM country_codes
WHERE country_name IS NOT NULL AND iso2_code NOT IN ('WLD', 'EU')
