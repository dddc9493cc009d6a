"""Declared schemas of the raw input tables."""

SCHEMAS = {
    "events_client": """
        event_id bigint, event_time timestamp_ntz, event_day date, received_at timestamp_ntz,
        app_name string, event_name string, idfv string, user_id bigint, idfa string,
        android_id string, install_id string, synthetic_id string, platform string,
        device_model string, country string, user_name string, num_attr1 decimal(12,2),
        str_attr1 string, str_attr2 string
    """,
    "internal_transactions": """
        int_trans_id bigint, user_id bigint, client_id bigint, product_id bigint,
        trans_date timestamp_ntz, trans_type string, amount decimal(12,2),
        play_money_amount decimal(12,2), deposit_credits_amount decimal(12,2),
        balance decimal(12,2), description string
    """,
    "played_games": """
        game_id bigint, user_id bigint, tournament_id bigint, gametype_id bigint,
        start_time timestamp_ntz, finish_time timestamp_ntz
    """,
    "login_activity": "user_id bigint, activity_date timestamp_ntz, platform_id int",
    "dim_users": """
        user_id bigint, username string, email string, createdate timestamp_ntz,
        real_money_date timestamp_ntz, guest_play_account int, guest_convert_date timestamp_ntz,
        last_login timestamp_ntz, advertiser_id string, partnertag string, country string,
        city binary, zip string, birthdate string, balance decimal(12,2),
        play_money decimal(12,2), deposit_credits decimal(12,2), universe bigint,
        user_banned int, user_banned_date timestamp_ntz, email_suppressed boolean,
        email_preferences array<struct<category_id: int, value: int>>,
        tags array<string>,
        club_months array<struct<
            year: int, month: int, games_played: int, entry_fees_paid: decimal(12,2),
            adjust_points: int>>,
        erasure struct<
            ticket_no: string, status: string, events_stage: string, devices_stage: string,
            account_stage: string, ads_stage: string, id_map_stage: string>
    """,
    "client_combos": """
        client_id bigint, user_id bigint, device string, platform string, operating_system string
    """,
    "tournaments": """
        tournament_id bigint, ttemplate_id bigint, gametype_id bigint, game_name string,
        category string, type_name string, fee decimal(12,2), purse decimal(12,2),
        prize_percent int, max_players int, reg_open timestamp_ntz, reg_close timestamp_ntz
    """,
    "ad_partner_installs": """
        load_id bigint, ad_partner_id string, app_name string, platform string,
        inserted_on timestamp_ntz, install_date timestamp_ntz, click_date timestamp_ntz,
        network_name string, campaign_id string, campaign_name string, request_adgroup string,
        site_id string, tracker_id string, country_code string, matched_on string, idfa string,
        idfv string, adid string, android_id string
    """,
    "campaign_stats": """
        start_date date, updated_at timestamp_ntz, app string, source string, platform string,
        country_field string, adn_campaign_id string, adn_campaign_name string,
        adn_sub_campaign_id string, adn_impressions string, adn_clicks string,
        adn_installs string, adn_cost string
    """,
    "landed_lines": """
        file_path string, line_no int, feed string, landed_at timestamp_ntz, line string
    """,
    "model_scores": """
        score_id bigint, kind string, user_id bigint, idfv string, install_date date,
        predict_date date, days_observation int, days_horizon int, model_version int,
        model_path string, score double, updated_at timestamp_ntz
    """,
    "device_catalog": """
        catalog_id bigint, brand string, model_name string, model_code string, released string,
        category string, display_resolution string
    """,
}
