WITH pieces AS (
    SELECT user_id, coalesce(username, '') AS name, split_part(name, '.', 1) AS prefix,
           regexp_replace(name, '[^0-9]', '', 'g') AS digits,
           split_part(coalesce(email, ''), '@', 1) AS mailbox,
           split_part(coalesce(email, ''), '@', 2) AS domain,
           regexp_replace(partnertag, '[^0-9]', '', 'g') AS tag_digits,
           regexp_replace(zip, '[^0-9]', '', 'g') AS zip_digits
    FROM dim_users
)
SELECT user_id, split_part(name, '.', 2) AS username_suffix, length(prefix) AS prefix_length,
       length(digits) AS username_digits,
       (length(digits) = 4 AND digits BETWEEN '1910' AND '2018')::INT AS username_has_year,
       len(string_split(mailbox, '.')) - 1 AS mailbox_dots,
       regexp_extract(domain, '[^.]*$') AS domain_ending,
       contains(domain, '.edu')::INT AS is_student,
       (prefix = mailbox AND prefix <> '')::INT AS name_equals_mailbox,
       if(length(tag_digits) BETWEEN 1 AND 18, tag_digits, '-999')::BIGINT AS partnertag_int,
       if(length(zip_digits) BETWEEN 1 AND 18, zip_digits, '-999')::BIGINT AS zip_int
FROM pieces
