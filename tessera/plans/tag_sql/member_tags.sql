-- Daily member tags: mobile number present, logged in within the past 3 months,
-- ordered within the past 12 months (0/1).
SELECT member_id,
       if_null(mobile) AS mobile_valid,
       if_in_months(last_login_date, -3) AS login_3m,
       if_in_months_o(last_order_date, -12) AS order_12m
FROM member_profile
